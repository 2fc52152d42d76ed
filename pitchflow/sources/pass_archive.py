"""Validate the pass-event archive: collapse copies, quarantine incomplete, self and cross-team passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_ORDER = ["time_ms", "event_id"]


def classify_events(archive: DataFrame) -> DataFrame:
    """One row per event id with its row count (``copies``) and ``reason`` (null when valid)."""
    events = archive.groupBy("event_id").agg(
        F.first(F.struct("match_id", "fromPlayer", "toPlayer", "team", "time")).alias("e"),
        F.count(F.lit(1)).alias("copies"),
    )
    frm, to, team = F.col("e.fromPlayer"), F.col("e.toPlayer"), F.col("e.team")
    prefix = F.concat(team, F.lit("_"))
    reason = (
        F.when(to.isNull(), F.lit("no_receiver"))
        .when(team.isNull(), F.lit("no_team"))
        .when(frm == to, F.lit("self_pass"))
        .when(~(frm.startswith(prefix) & to.startswith(prefix)), F.lit("cross_team"))
    )
    return events.select(
        "event_id",
        F.col("e.match_id").alias("match_id"),
        frm.alias("from_player"),
        to.alias("to_player"),
        team.alias("team"),
        F.col("e.time").alias("time_ms"),
        "copies",
        reason.alias("reason"),
    )


def clean_passes(archive: DataFrame) -> DataFrame:
    """Valid events, one per event id, with ``from_player, to_player, team, time_ms``."""
    return classify_events(archive).where(F.col("reason").isNull()).select(
        "event_id", "match_id", "from_player", "to_player", "team", "time_ms"
    )


def rejected_passes(archive: DataFrame) -> DataFrame:
    """Invalid events with the first failing reason and how many rows the event had."""
    return classify_events(archive).where(F.col("reason").isNotNull()).select("event_id", "match_id", "reason", "copies")


def write_validated(archive: DataFrame, clean_path: str, rejects_path: str, mode: str = "overwrite") -> None:
    """Validate once and write the clean events and the quarantine table."""
    classified = classify_events(archive).persist()
    try:
        classified.where(F.col("reason").isNull()).drop("reason", "copies").write.mode(mode).parquet(clean_path)
        classified.where(F.col("reason").isNotNull()).select("event_id", "match_id", "reason", "copies").write.mode(mode).parquet(
            rejects_path
        )
    finally:
        classified.unpersist()
