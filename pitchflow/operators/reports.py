"""The figures a match dashboard shows, as tables: latest frames, team lists, leaderboards,
possession highlights and the player directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchflow.functions import format_half_up, jersey_of, side_of, speed_percent
from pitchflow.operators.sequence import null_safe_join
from pitchflow.schemas import FRAME_ORDER

BOARD_SIZE = 6
HIGHLIGHT_THRESHOLD = 0.12
TEAMS = ("Home", "Away")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one aggregation (no sort of the group)."""
    others = [c for c in df.columns if c not in keys]
    o = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), o).alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def latest_frame(frames: DataFrame) -> DataFrame:
    """Each match's most recent frame with its player count."""
    latest = latest_by(frames.select("match_key", "partition", "offset", "ts_ms", "ball", "players"), ["match_key"], FRAME_ORDER)
    return latest.withColumn("n_players", F.size("players"))


def team_lineup(latest: DataFrame) -> DataFrame:
    """Each side's players in the latest frame, with jersey, speed bar and speed label."""
    sides = [
        latest.select(
            "match_key", F.lit(team).alias("team"), F.posexplode(F.filter("players", lambda p: p["team"] == team)).alias("pos", "p")
        )
        for team in TEAMS
    ]
    both = sides[0].unionByName(sides[1])
    speed = F.coalesce(F.col("p.vel"), F.lit(0.0))
    return both.select(
        "match_key",
        "team",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.id").alias("player_id"),
        jersey_of(F.col("p.id")).alias("jersey"),
        speed_percent(speed).alias("speed_pct"),
        F.concat(format_half_up(speed, 1), F.lit(" m/s")).alias("speed_label"),
    )


def player_directory(samples: DataFrame) -> DataFrame:
    """Every player id seen per match with jersey, side, sample count and first and last time."""
    return samples.groupBy("match_key", "player_id").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    ).select(
        "match_key",
        "player_id",
        jersey_of("player_id").alias("jersey"),
        side_of("player_id").alias("side"),
        "samples",
        "first_ms",
        "last_ms",
    )


def _board(metrics: DataFrame, keys: Sequence[str], rank_by, k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(rank_by.desc(), F.col("player_id").asc())
    return metrics.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_triangles(metrics: DataFrame, k: int = BOARD_SIZE, keys: Sequence[str] = ("match_key",)) -> DataFrame:
    """Players in most triangles; bars relative to the leader (divisor at least 1)."""
    board = _board(metrics, keys, F.col("triangles"), k)
    lead = F.max("triangles").over(Window.partitionBy(*keys))
    return board.select(
        *keys,
        "rank",
        "player_id",
        jersey_of("player_id").alias("jersey"),
        side_of("player_id").alias("side"),
        "triangles",
        (F.col("triangles") / F.greatest(lead, F.lit(1)) * 100).alias("pct"),
    )


def top_influence(metrics: DataFrame, k: int = BOARD_SIZE, keys: Sequence[str] = ("match_key",)) -> DataFrame:
    """Highest PageRank players (ranked on 6 decimals), top playmaker flagged, bars and labels."""
    board = _board(metrics, keys, F.round("influence", 6), k)
    lead = F.max("influence").over(Window.partitionBy(*keys))
    return board.select(
        *keys,
        "rank",
        "player_id",
        jersey_of("player_id").alias("jersey"),
        side_of("player_id").alias("side"),
        "influence",
        (F.col("influence") / F.greatest(lead, F.lit(0.001)) * 100).alias("pct"),
        (F.col("rank") == 1).alias("top_playmaker"),
        format_half_up("influence", 3).alias("label"),
    )


def on_pitch(latest: DataFrame) -> DataFrame:
    """The players of each match's latest frame with their slot."""
    return latest.select("match_key", F.posexplode("players").alias("slot", "p")).select(
        "match_key", F.col("slot").cast("int").alias("slot"), F.col("p.id").alias("player_id")
    )


def influential_players(latest: DataFrame, influence: DataFrame, threshold: float = HIGHLIGHT_THRESHOLD) -> DataFrame:
    """On-pitch players whose influence is strictly above ``threshold`` (0 when not a vertex)."""
    players = on_pitch(latest)
    scored = null_safe_join(players, influence.select("match_key", "player_id", "influence"), ["match_key", "player_id"], "left")
    scored = scored.withColumn("influence", F.coalesce("influence", F.lit(0.0)))
    return scored.where(F.col("influence") > threshold).select("match_key", "slot", "player_id", "influence")


def pitch_highlights(latest: DataFrame, insight: DataFrame, threshold: float = HIGHLIGHT_THRESHOLD) -> DataFrame:
    """On-pitch players scored by a published insight's influence map; ``glow`` above ``threshold``."""
    players = on_pitch(latest)
    joined = null_safe_join(players, insight.select("match_key", "influence"), ["match_key"], "left")
    infl = F.coalesce(F.try_element_at(F.col("influence"), F.col("player_id")), F.lit(0.0))
    return joined.select("match_key", "slot", "player_id", infl.alias("influence"), (infl > threshold).alias("glow"))
