"""Ball touches, possession and completed passes from decoded frames.

A frame's nearest player is an arg-min over its own players array (no shuffle). A touch is a
frame whose nearest player is within the touch radius. Possession is the last touch so far;
a pass is a touch by a different player of the same team as the previous touch. All scans
are per match and ordered by ``(ts_ms, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchflow.functions import distance
from pitchflow.operators.sequence import evaluate_once, null_safe_join, with_last_seen, with_previous, with_running_sum
from pitchflow.schemas import FRAME_ORDER

TOUCH_RADIUS = 2.5
TRIGGER_MS = 5000
SLICE_MS = 60_000

FRAME_ID = ["match_key", "partition", "offset", "ts_ms"]


def _slice(ts: str = "ts_ms", slice_ms: int = SLICE_MS):
    return F.floor(F.col(ts) / F.lit(slice_ms))


def nearest_player(frames: DataFrame, id_cols: Sequence[str] = FRAME_ID) -> DataFrame:
    """The player nearest the ball in every frame, with the planar distance.

    On equal distance the player earlier in the array wins: the arg-min runs over
    ``(dist, index)`` pairs. Players must have finite coordinates (decoded frames do).
    """
    ranked = F.transform(
        F.col("players"),
        lambda p, i: F.struct(
            distance(p["x"], p["y"], F.col("ball.x"), F.col("ball.y")).alias("dist"),
            i.alias("i"),
            p["id"].alias("player_id"),
            p["team"].alias("team"),
        ),
    )
    best = evaluate_once(frames, list(id_cols), best=F.array_min(ranked))
    return best.select(
        *id_cols,
        F.col("best.player_id").alias("player_id"),
        F.col("best.team").alias("team"),
        F.col("best.dist").alias("dist"),
    ).where(F.col("dist").isNotNull())


def ball_touches(frames: DataFrame, radius: float = TOUCH_RADIUS, id_cols: Sequence[str] = FRAME_ID) -> DataFrame:
    """Frames whose nearest player is within ``radius`` metres (inclusive)."""
    return touches_of(nearest_player(frames, id_cols), radius)


def touches_of(near: DataFrame, radius: float = TOUCH_RADIUS) -> DataFrame:
    """The rows of :func:`nearest_player` that are touches."""
    return near.where(F.col("dist") <= F.lit(float(radius)))


def possession_timeline(
    near: DataFrame, radius: float = TOUCH_RADIUS, keys: Sequence[str] = ("match_key",), slice_ms: int = SLICE_MS
) -> DataFrame:
    """Touch-level possessor of every frame: the latest touch at or before it, with no time limit.

    ``near`` has the frames' nearest players.
    """
    touch = F.when(
        F.col("dist") <= F.lit(float(radius)),
        F.struct(F.col("player_id").alias("id"), F.col("team").alias("team"), F.col("ts_ms").alias("ts")),
    )
    filled = with_last_seen(near, list(keys), FRAME_ORDER, touch, _slice("ts_ms", slice_ms), "poss")
    return filled.select(
        *FRAME_ID,
        F.col("poss.id").alias("possessor_id"),
        F.col("poss.team").alias("possessor_team"),
        F.col("poss.ts").alias("last_touch_ms"),
    )


def touch_sequence(
    touches: DataFrame, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Touches with the previous touch of the same match (``prev``) and a pass flag.

    ``is_pass`` is true when the previous touch's player differs and its team is the same;
    ids and teams compare exactly.
    """
    seq = with_previous(touches, list(keys), list(order), ["player_id", "team"], _slice("ts_ms", slice_ms), "prev")
    is_pass = (
        F.col("prev").isNotNull()
        & ~F.col("prev.player_id").eqNullSafe(F.col("player_id"))
        & F.col("prev.team").eqNullSafe(F.col("team"))
    )
    return seq.withColumn("is_pass", is_pass)


def detect_passes(
    touches: DataFrame, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Completed passes: a touch following a teammate's touch, stamped with the receiving frame."""
    seq = touch_sequence(touches, keys, order, slice_ms)
    others = [c for c in touches.columns if c not in ("player_id", "team", "dist")]
    return seq.where("is_pass").select(
        *others,
        F.col("prev.player_id").alias("from_player"),
        F.col("player_id").alias("to_player"),
        F.col("team"),
    )


def telemetry_passes(touches: DataFrame) -> DataFrame:
    """Every completed pass of every match, from the touches of decoded frames."""
    return detect_passes(touches).select(
        "match_key", "partition", "offset", "ts_ms", "from_player", "to_player", "team"
    )


def possession_spells(touches: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Maximal runs of consecutive touches by one team, with duration, touches and passes."""
    seq = touch_sequence(touches, slice_ms=slice_ms)
    starts = F.when(F.col("prev").isNull() | ~F.col("prev.team").eqNullSafe(F.col("team")), 1).otherwise(0)
    numbered = with_running_sum(seq, ["match_key"], FRAME_ORDER, starts, _slice("ts_ms", slice_ms), "spell_no")
    return numbered.groupBy("match_key", "spell_no").agg(
        F.first("team").alias("team"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("touches"),
        F.count_if("is_pass").alias("passes"),
    ).select("match_key", F.col("spell_no").cast("bigint"), "team", "start_ms", "end_ms", "touches", "passes")


def possession_team(passes: DataFrame, touches: DataFrame) -> DataFrame:
    """Team of each match's last pass beside the team of its last touch."""
    order = F.struct(*[F.col(c) for c in FRAME_ORDER])
    last_touch = touches.groupBy("match_key").agg(F.max_by(F.struct("team", "ts_ms"), order).alias("t"))
    last_pass = passes.groupBy("match_key").agg(F.max_by(F.struct("team", "ts_ms"), order).alias("p"))
    joined = null_safe_join(last_touch, last_pass, ["match_key"], "left")
    return joined.select(
        "match_key",
        F.col("p.team").alias("possession_team"),
        F.col("p.ts_ms").alias("last_pass_ms"),
        F.col("t.team").alias("last_touch_team"),
        F.col("t.ts_ms").alias("last_touch_ms"),
    )


def share_columns(home: str = "home_frames", away: str = "away_frames"):
    """``home_pct`` rounded half up to a whole percent, ``away_pct = 100 - home_pct``."""
    total = F.greatest(F.col(home) + F.col(away), F.lit(1))
    home_pct = F.floor(F.col(home) / total * 100 + 0.5).cast("int")
    return [home_pct.alias("home_pct"), (F.lit(100) - home_pct).cast("int").alias("away_pct")]


def possession_share(frames: DataFrame, passes: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Frames credited to the team of the latest pass visible at or before each frame.

    A pass becomes visible at the end of its trigger interval. Frames are first counted per
    match and interval, and passes reduced to the last pass per match and interval, so the
    ordered lookup runs over one small row per interval instead of over every frame.
    """
    t = F.lit(int(trigger_ms))
    frame_counts = frames.groupBy("match_key", F.floor(F.col("ts_ms") / t).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = F.struct(*[F.col(c) for c in FRAME_ORDER])
    pass_last = passes.groupBy("match_key", F.floor(F.col("ts_ms") / t).alias("bucket")).agg(
        F.max_by("team", order).alias("team")
    )
    rows = frame_counts.select("match_key", "bucket", "n", F.lit(None).cast("string").alias("team"), F.lit(0).alias("kind")).unionByName(
        pass_last.select("match_key", "bucket", F.lit(None).cast("bigint").alias("n"), "team", F.lit(1).alias("kind"))
    )
    # A pass row for a bucket sorts after that bucket's frame row, so frames see only earlier buckets.
    w = Window.partitionBy("match_key").orderBy("bucket", "kind").rowsBetween(Window.unboundedPreceding, -1)
    credited = rows.withColumn("credit", F.last(F.when(F.col("kind") == 1, F.struct("team")), ignorenulls=True).over(w))
    counted = credited.where(F.col("kind") == 0)
    return counted.groupBy("match_key").agg(
        F.coalesce(F.sum(F.when(F.col("credit.team") == "Home", F.col("n"))), F.lit(0)).alias("home_frames"),
        F.coalesce(F.sum(F.when(F.col("credit.team") == "Away", F.col("n"))), F.lit(0)).alias("away_frames"),
    ).select("match_key", "home_frames", "away_frames", *share_columns())


def pass_counts(passes: DataFrame, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER) -> DataFrame:
    """Weighted passing matrix: passes per (passer, receiver), first and last time, latest team."""
    o = F.struct(*[F.col(c) for c in order])
    return passes.groupBy(*keys, "from_player", "to_player").agg(
        F.max_by("team", o).alias("team"),
        F.count(F.lit(1)).alias("passes"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
