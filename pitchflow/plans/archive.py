"""Jobs over the pass-event archive and the match sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchflow.operators import graph as G
from pitchflow.operators import possession
from pitchflow.session import read_table, scratch_path
from pitchflow.sources import match_sheet as ms
from pitchflow.sources import pass_archive as pa

TOP_PASSERS = 6


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return pa.clean_passes(read_table(spark, base_dir, "pass_archive"))


def pass_archive_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the archive, write valid events and the quarantine, and return the valid events."""
    base = scratch_path(spark, "pass_archive")
    pa.write_validated(read_table(spark, base_dir, "pass_archive"), f"{base}/clean", f"{base}/rejects")
    return spark.read.parquet(f"{base}/clean").select("event_id", "match_id", "from_player", "to_player", "team", "time_ms")


def pass_archive_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid archive events with the first failing reason and their row count."""
    return pa.rejected_passes(read_table(spark, base_dir, "pass_archive"))


def archive_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted passing matrix per archived match."""
    ev = clean_events(spark, base_dir).withColumn("ts_ms", F.col("time_ms"))
    return possession.pass_counts(ev, ["match_id"], pa.ARCHIVE_ORDER).select(
        "match_id", "from_player", "to_player", "team", "passes", "first_ms", "last_ms"
    )


def archive_match_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles and influence over each archived match's whole pass graph."""
    edges = clean_events(spark, base_dir).select("match_id", "from_player", "to_player").distinct()
    return G.graph_metrics(edges, ["match_id"])


def archive_match_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank influence over each archived match's whole pass graph."""
    return archive_match_metrics(spark, base_dir).select("match_id", "player_id", "influence")


def archive_match_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undirected triangles over each archived match's whole pass graph."""
    return archive_match_metrics(spark, base_dir).select("match_id", "player_id", "triangles")


def archive_window_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-match insight over each archived match's last 200 valid passes."""
    window = G.recent_passes(clean_events(spark, base_dir), G.WINDOW_PASSES, ["match_id"], pa.ARCHIVE_ORDER)
    return G.window_insights(window, ["match_id"], pa.ARCHIVE_ORDER).select(
        "match_id", "triangles", "influence", "possession_team", "n_vertices", "n_edges"
    )


def archive_insight_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The insight each archived match would have shown at every 5-second boundary that follows a new pass."""
    return G.insights_over_time(clean_events(spark, base_dir), keys=["match_id"], order=pa.ARCHIVE_ORDER)


def archive_top_passers(spark: SparkSession, base_dir: str, k: int = TOP_PASSERS) -> DataFrame:
    """The players who completed most valid passes per match, with their distinct receivers."""
    per = clean_events(spark, base_dir).groupBy("match_id", F.col("from_player").alias("player_id")).agg(
        F.count(F.lit(1)).alias("passes"), F.count_distinct("to_player").alias("receivers")
    )
    w = Window.partitionBy("match_id").orderBy(F.col("passes").desc(), F.col("player_id").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "match_id", "rank", "player_id", "passes", "receivers"
    )


def match_sheet_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest revision of every match."""
    return ms.latest_revision(read_table(spark, base_dir, "match_sheet"))


def match_sheet_merge(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Merge the match sheet into a long-lived match table in several batches, then replay one.

    The rows are dealt into ``batches`` groups by a hash of each revision and merged newest
    group first, so later revisions often arrive before earlier ones; the first group is then
    merged again to show a replay changes nothing.
    """
    sheet = read_table(spark, base_dir, "match_sheet")
    path = scratch_path(spark, "match_table")
    group = F.pmod(F.xxhash64("match_id", "updated_at"), F.lit(batches))
    for b in reversed(range(batches)):
        ms.merge_revisions(spark, path, sheet.where(group == b))
    return ms.merge_revisions(spark, path, sheet.where(group == batches - 1)).select(*ms.SHEET_COLUMNS)


def passes_by_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid archived passes and matches per competition of the current match sheet."""
    ev = clean_events(spark, base_dir)
    sheet = match_sheet_latest(spark, base_dir).select("match_id", "competition")
    per_match = ev.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_match.join(sheet, "match_id", "left")
    return joined.groupBy("competition").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("n").alias("passes")
    ).select("competition", "matches", "passes", (F.col("passes") / F.col("matches")).alias("per_match"))


# Plain SQL statements of what the archive jobs return, over tables registered under their own
# names; the tests run them on another engine and compare the results with the Spark jobs.

VALID_PASSES_SQL = """
SELECT DISTINCT event_id, match_id, fromPlayer AS from_player, toPlayer AS to_player, team, time AS time_ms
FROM pass_archive
WHERE toPlayer IS NOT NULL AND team IS NOT NULL AND fromPlayer <> toPlayer
  AND starts_with(fromPlayer, team || '_') AND starts_with(toPlayer, team || '_')
"""

REJECTED_PASSES_SQL = """
WITH ev AS (
  SELECT event_id, any_value(match_id) AS match_id, any_value(fromPlayer) AS f,
         any_value(toPlayer) AS t, any_value(team) AS team, count(*) AS copies
  FROM pass_archive GROUP BY event_id
), r AS (
  SELECT event_id, match_id, copies,
         CASE WHEN t IS NULL THEN 'no_receiver'
              WHEN team IS NULL THEN 'no_team'
              WHEN f = t THEN 'self_pass'
              WHEN NOT (starts_with(f, team || '_') AND starts_with(t, team || '_')) THEN 'cross_team'
         END AS reason
  FROM ev
)
SELECT event_id, match_id, reason, copies FROM r WHERE reason IS NOT NULL
"""

PASS_MATRIX_SQL = f"""
SELECT match_id, from_player, to_player, any_value(team) AS team, count(*) AS passes,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM ({VALID_PASSES_SQL}) v
GROUP BY match_id, from_player, to_player
"""

TOP_PASSERS_SQL = f"""
WITH per AS (
  SELECT match_id, from_player AS player_id, count(*) AS passes, count(DISTINCT to_player) AS receivers
  FROM ({VALID_PASSES_SQL}) v GROUP BY match_id, from_player
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id ORDER BY passes DESC, player_id ASC) AS INTEGER) AS rank
  FROM per
)
SELECT match_id, rank, player_id, passes, receivers FROM ranked WHERE rank <= {TOP_PASSERS}
"""

LATEST_SHEET_SQL = """
SELECT DISTINCT match_id, updated_at, competition, kickoff, home_club, away_club, venue,
       pitch_length, pitch_width, feed
FROM match_sheet s
WHERE updated_at = (SELECT max(updated_at) FROM match_sheet m WHERE m.match_id = s.match_id)
"""

PASSES_BY_COMPETITION_SQL = f"""
SELECT l.competition, count(DISTINCT v.match_id) AS matches, count(*) AS passes,
       count(*) / count(DISTINCT v.match_id) AS per_match
FROM ({VALID_PASSES_SQL}) v LEFT JOIN ({LATEST_SHEET_SQL}) l ON v.match_id = l.match_id
GROUP BY l.competition
"""
