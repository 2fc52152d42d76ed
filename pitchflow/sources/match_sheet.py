"""The match sheet: latest revision per match, and an upsert into a long-lived match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.tables import VersionedTable

SHEET_COLUMNS = [
    "match_id",
    "updated_at",
    "competition",
    "kickoff",
    "home_club",
    "away_club",
    "venue",
    "pitch_length",
    "pitch_width",
    "feed",
]


def latest_revision(sheet: DataFrame) -> DataFrame:
    """One row per match: the revision with the greatest ``updated_at``, columns as stored."""
    others = [c for c in SHEET_COLUMNS if c != "match_id"]
    return sheet.groupBy("match_id").agg(F.max_by(F.struct(*others), F.col("updated_at")).alias("r")).select(
        "match_id", *[F.col(f"r.{c}").alias(c) for c in others]
    )


def merge_revisions(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of revisions into the match table at ``table_path``.

    A revision inserts its match when absent and replaces the stored row only when its
    ``updated_at`` is greater, so batches may arrive in any order and a replayed batch changes
    nothing. Each merge writes a new version of the table; readers see whole versions only.
    """
    table = VersionedTable(spark, table_path)
    version = (table.versions() or [-1])[-1]
    current = table.read(version)
    incoming = batch.select(*SHEET_COLUMNS)
    merged = latest_revision(incoming if current is None else current.select(*SHEET_COLUMNS).unionByName(incoming))
    table.commit(merged, version)
    return table.read()
