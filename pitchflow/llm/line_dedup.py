"""Dropping lines that several documents share, over a corpus that gains and loses documents.

A :class:`LineIndex` keeps a reference for each line of each document, and cuckoo filters of all
lines, one for each shard of the lines' hashes. Most lines occur in one document only: a line that
its filter doesn't know yet is put into the filter, and that's all. A line that the filter may know
is noted, and only noted lines are counted exactly, from the references. So taking a document out
again restores the lines that other documents had lost to it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchflow.llm.cuckoo import CuckooFilters
from pitchflow.llm.texts import map_text_chunks
from pitchflow.session import read_table, scratch_path

#: Shorter lines, in code points without white space at the ends, are never dropped.
SHORTEST = 10
#: A new index gets a shard for so many references of its first documents.
SHARD = 250_000
#: Buckets of a filter: room for the lines of a shard that doubles.
BUCKETS = 1 << 17
#: Documents of one line are dealt out over so many tasks.
SALTS = 16

_SPACE = b"\x20\t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of a line without white space at its ends and with A-Z in lower case, or None if it is short."""
    line = line.strip(_SPACE)
    return hashlib.blake2b(line.lower(), digest_size=16).digest() if len(line) >= SHORTEST and len(line.decode()) >= SHORTEST else None


def line_references(docs: DataFrame) -> DataFrame:
    """``key`` and ``doc_id`` for each different line of a document that isn't short."""

    def start():
        def run(rows: pa.RecordBatch, texts: list[bytes | None]) -> pa.RecordBatch:
            keys = [{line_key(line) for line in (t or b"").split(b"\n")} - {None} for t in texts]
            ids = rows.column(0).take(pa.array(np.repeat(np.arange(len(texts)), [len(k) for k in keys])))
            return pa.RecordBatch.from_arrays([pa.array([k for own in keys for k in own], pa.binary()), ids], names=["key", "doc_id"])

        return run

    rows = docs.select("doc_id", "text")
    return map_text_chunks(rows, "text", f"key binary, doc_id {rows.schema['doc_id'].dataType.simpleString()}", start)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different keys of each batch, and whether they occur in it more than once."""
    for batch in batches:
        found = batch.column(0).value_counts()
        yield pa.RecordBatch.from_arrays([found.field(0), pa.compute.greater(found.field(1), 1)], names=["key", "again"])


def _pass_filters(remove: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the keys of whole shards into the shards' filters, or take them out.

    The rows of a shard come together, those with its filters (``cells``) first. Gives the keys that
    may have been there before, and each shard's new filters.
    """

    def rows(shard: int, keys: list[bytes | None], cells: list[bytes | None]) -> pa.RecordBatch:
        columns = [pa.array([shard] * len(keys), pa.int32()), pa.array(keys, pa.binary()), pa.array(cells, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "key", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filters = None, CuckooFilters(BUCKETS)
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if low < high and shards[low] != shard:
                    yield rows(shard, [None] * len(filters.tables), filters.to_bytes())
                    shard, filters = int(shards[low]), CuckooFilters(BUCKETS)
                part = batch.slice(low, high - low)
                filters.load(part.column("cells").drop_null().to_pylist())
                part = part.filter(part.column("key").is_valid())
                keys = part.column("key").to_pylist()
                hashes = np.frombuffer(b"".join(keys), np.uint64)[::2]
                if remove:
                    filters.remove(hashes)
                    continue
                new, first = np.zeros(len(keys), bool), np.unique(hashes, return_index=True)[1]
                new[first] = ~filters.find(hashes[first])
                filters.add(hashes[new])
                noted = [k for k, n, again in zip(keys, new.tolist(), part.column("again").to_pylist(), strict=True) if again or not n]
                yield rows(shard, noted, [None] * len(noted))
        yield rows(shard, [None] * len(filters.tables), filters.to_bytes())

    return run


def _spread_join(references: DataFrame, lines: DataFrame) -> DataFrame:
    """Join by ``key``, with the documents of one line dealt out over several tasks."""
    salted = references.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(lines.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["key", "salt"]).drop("salt")


class LineIndex:
    """Which documents hold each line, kept under ``folder``, which every executor must reach.

    Each change writes a folder of its own and then a row of the table ``changes``; a change that
    was cut off has no such row and doesn't count. Only one change may run at a time.

    Every line is either in its shard's filter or among the noted ones, whatever is added or
    removed. Lines are only noted for good, so one that no longer repeats costs time, not more.
    """

    def __init__(self, spark: SparkSession, folder: str, new: bool = False):
        """Open the index, or start one in an unused folder, to which documents must be added first."""
        self.spark, self.folder = spark, folder.rstrip("/")
        log = [] if new else spark.read.parquet(f"{self.folder}/changes").orderBy("number").collect()
        self.names, self.shards = [row["name"] for row in log], log[-1]["shards"] if log else None

    def _table(self, name: str, latest: bool = False) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{n}/{name}" for n in (self.names[-1:] if latest else self.names)])

    def _change(self, references: DataFrame, remove: bool) -> None:
        name = uuid.uuid4().hex
        path = f"{self.folder}/{name}"
        references.write.parquet(f"{path}/references")
        written = self.spark.read.parquet(f"{path}/references")
        self.shards = self.shards or 1 + written.count() // SHARD
        # A noted line needs no filter, and may share its fingerprint with a line that stays.
        keys = written.select("key") if not remove else written.join(self._noted(), "key", "left_anti").select("key")
        keys = keys.mapInArrow(_distinct, "key binary, again boolean").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int"))
        if self.names:
            keys = keys.unionByName(self._table("lines", latest=True).where("cells IS NOT NULL").select("shard", "cells"), allowMissingColumns=True)
        else:
            keys = keys.withColumn("cells", F.lit(None).cast("binary"))
        dealt = keys.repartition(self.shards, "shard").sortWithinPartitions("shard", F.col("cells").isNull())
        dealt.mapInArrow(_pass_filters(remove), "shard int, key binary, cells binary").write.parquet(f"{path}/lines")
        row = (len(self.names), name, self.shards)
        self.spark.createDataFrame([row], "number int, name string, shards int").write.mode("append").parquet(f"{self.folder}/changes")
        self.names.append(name)

    def _noted(self) -> DataFrame:
        return self._table("lines").where("key IS NOT NULL").select("key").distinct()

    def add(self, docs: DataFrame) -> None:
        """Add the lines of ``text`` of each ``doc_id``. Lines of a repeated id count for one document."""
        self._change(line_references(docs).withColumn("change", F.lit(1).cast("long")), remove=False)

    def remove(self, ids: DataFrame) -> None:
        """Take out the documents whose ``doc_id`` is given; ids that aren't there have no effect."""
        own = self._table("references").join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
        held = own.groupBy("key", "doc_id").agg((-F.sum("change")).alias("change"))
        self._change(held.where("change < 0"), remove=True)

    def lost_lines(self) -> DataFrame:
        """``key`` and ``doc_id`` of lines that a smaller id holds too. Documents without an id
        count as one, which comes after all others."""
        held = _spread_join(self._table("references"), self._noted()).groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
        counts = held.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")).where("documents > 1")
        return _spread_join(held, counts).where(~F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "doc_id")

    def drop_shared_lines(self, docs: DataFrame) -> DataFrame:
        """Leave each line only in the document of the smallest id that holds it.

        Adds the long columns ``n_lines`` (before) and ``n_dropped``; columns of these names are
        replaced and all others kept. An empty text is one empty line; a null one is too, and stays null.
        """
        lost = self.lost_lines().groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("key").alias("lost"))
        rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("n_lines", "n_dropped", "text")]).alias("row"), "doc_id", "text")
        rows = rows.join(lost, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("row", "lost", "text")

        def start():
            def run(part: pa.RecordBatch, texts: list[bytes | None]) -> pa.RecordBatch:
                kept, n_lines = [], []
                for text, keys in zip(texts, part.column("lost").to_pylist(), strict=True):
                    lines, keys = (text or b"").split(b"\n"), set(keys or ())
                    kept.append([line for line in lines if line_key(line) not in keys] if keys else lines)
                    n_lines.append(len(lines))
                texts = [None if t is None else b"\n".join(k) for t, k in zip(texts, kept, strict=True)]
                dropped = [n - len(k) for n, k in zip(n_lines, kept, strict=True)]
                columns = [part.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines), pa.array(dropped)]
                return pa.RecordBatch.from_arrays(columns, names=["row", "text", "n_lines", "n_dropped"])

            return run

        schema = T.StructType([rows.schema["row"], rows.schema["text"], *T.StructType.fromDDL("n_lines long, n_dropped long").fields])
        made = map_text_chunks(rows, "text", schema, start).select("row.*", "text", "n_lines", "n_dropped")
        return made.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once every line stays in one document only."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    index = LineIndex(spark, scratch_path(spark, "lines"), new=True)
    index.add(docs)
    left = index.drop_shared_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
