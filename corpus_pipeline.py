"""From raw documents to training tokens.

Each stage gets the documents that the stage before it kept, in the columns of ``documents``, and
is written as Parquet before the next one reads it. Further columns pass through all but the last
stage. Documents with a null, empty or blank text are kept, as nothing speaks against them, and have
no tokens or those of their white space; rows without an id are documents like any other. Of rows
that repeat both id and text one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.llm.bpe import encode_texts
from pitchflow.llm.decontaminate import decontaminate
from pitchflow.llm.near_duplicates import keep_one_of_each_group
from pitchflow.llm.personal_data import mask_personal_data
from pitchflow.llm.toxicity import score_toxicity
from pitchflow.session import read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the network trained on ``labels`` calls toxic."""
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), read_table(spark, tables, "labels"), F.lit(True))
    return scored.where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that share a passage with an item of ``benchmark``."""
    return decontaminate(docs, read_table(spark, tables, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts: the token ids of each document, with its source and language."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text")).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", mask_personal),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; their results lie in the shared folder."""
    docs, out = read_table(spark, tables, "documents"), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
