"""Cutting a corpus into training shards that all have the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and spread evenly over the interval from
0 to 1; sorted by that fraction, any stretch of rows has the sources in their overall proportion.
The sorted rows are cut into shards whose row counts differ by one at most. Ranks come from
counts of narrow slices and a row number within each slice, so that no task ever sorts a whole
source or the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchflow.session import read_table, shared_dir

#: Slices of a source, and of the whole corpus, that are ranked each on its own.
SLICES = 4096


def _ranked(rows: DataFrame, group: list[str], slice_col: str, order: list[str | Column], rank: str, total: str) -> DataFrame:
    """Add each row's 0-based ``rank`` in its group and the group's row count, ``total``."""
    slices = rows.groupBy(*group, slice_col).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    slices = slices.select(*group, slice_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(total))
    within = F.row_number().over(Window.partitionBy(*group, slice_col).orderBy(*order))
    return rows.withColumn("_within", within).join(slices, [*group, slice_col]).withColumn(rank, F.col("_before") + F.col("_within") - 1).drop("_before", "_within")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Give every row a shard and a place in it.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 1; a null text has none),
    ``text_crc32``, ``source``, ``shard`` (from 0) and ``slot`` (from 0, without gaps). A null
    source is a source of its own. Rows with equal ids and texts are all kept and placed one
    after another. Other columns aren't read. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).checkpoint()  # the texts are read once; all that follows is narrow
    spread = F.xxhash64(F.lit(seed), "_id", "text_crc32", "size")
    rows = rows.withColumns({"_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "_order": spread, "_slice": F.pmod(F.shiftright(spread, 40), F.lit(SLICES))})
    rows = rows.withColumn("_order", F.col("_order").bitwiseAND(F.lit((1 << 40) - 1)))
    ties = ["_id", "text_crc32", "size"]
    rows = _ranked(rows, ["_source"], "_slice", ["_order", *ties], "_rank", "_total").drop("_slice")
    rows = rows.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_total"))
    rows = rows.withColumn("_slice", F.floor(F.col("_fraction") * SLICES))
    rows = _ranked(rows, [], "_slice", ["_fraction", "_source", "_order", *ties], "_place", "_rows")
    rows = rows.withColumn("shard", F.expr(f"int(_place * {shards} div _rows)"))
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    return rows.select(F.col("_id").alias(id_col), "size", "text_crc32", "source", "shard", (F.col("_place") - first).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of all documents, each with the corpus's mixture of sources."""
    placed = assign_shards(read_table(spark, tables, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
