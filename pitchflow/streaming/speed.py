"""Live player speeds from positions, remembering each player's last sample per match.

A micro-batch is worked out player by player, so that a match with very many frames in it is shared
by many tasks. What one micro-batch hands on to the next is a table of each player's last sample;
the latest frame among a match's samples is its last kept frame, which the late-frame rule needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchflow.functions.columns import cap_speed, distance
from pitchflow.operators.motion import SLICE_MS
from pitchflow.operators.sequence import with_running_max_before
from pitchflow.schemas import ARRIVAL_ORDER, FRAME_ORDER

SPEED_CAP = 12.0

SAMPLE = "match_key string, partition int, offset bigint, slot int, player_id string, ts_ms bigint, x double, y double"
_SAMPLE_COLS = [f.split()[0] for f in SAMPLE.split(", ")]


def kept_frames(frames: DataFrame, seen: DataFrame) -> DataFrame:
    """The frames that a live reader keeps, given the players' last samples of the micro-batches before.

    A message that is read again is late, so each is kept once.
    """
    key = F.struct(*FRAME_ORDER)
    last = seen.groupBy("match_key").agg(F.max(key).alias("f")).select("match_key", "f.*")
    # Without a time of arrival and players, the last kept frames come first and give no samples.
    rows = frames.select("match_key", *ARRIVAL_ORDER, "ts_ms", "players").unionByName(last, allowMissingColumns=True)
    # Merge joins: nothing is sent through the driver with each micro-batch.
    ordered = with_running_max_before(
        rows.hint("merge"), ["match_key"], ARRIVAL_ORDER, key, F.floor(F.unix_millis("arrived") / SLICE_MS), "_last_kept"
    )
    return ordered.where(F.col("_last_kept").isNull() | (key > F.col("_last_kept"))).drop("_last_kept")


def player_speeds(frames: DataFrame, seen: DataFrame, cap: float = SPEED_CAP) -> DataFrame:
    """Speed of every player sample of the kept ones of ``frames``.

    It is the planar distance from the player's last sample in an earlier kept frame, here or in
    ``seen``, over the elapsed data time.
    """
    samples = kept_frames(frames, seen).select("match_key", *FRAME_ORDER, F.posexplode("players").alias("slot", "p")).select(
        "match_key", *FRAME_ORDER, "slot", F.col("p.id").alias("player_id"), F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )
    rows = samples.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)))
    player = Window.partitionBy("match_key", "player_id").orderBy(*FRAME_ORDER, "slot")
    frame = F.struct(*FRAME_ORDER)
    # An id may be repeated in a frame; only its last sample there counts for later frames.
    tail = F.when(~F.lead(frame).over(player).eqNullSafe(frame), F.struct("x", "y", "ts_ms"))
    previous = F.last("_tail", ignorenulls=True).over(player.rowsBetween(Window.unboundedPreceding, -1))
    seconds = (F.col("ts_ms") - F.col("_prev.ts_ms")) / 1000.0
    speed = F.when(seconds > 0, distance("x", "y", "_prev.x", "_prev.y") / seconds)
    found = rows.withColumn("_tail", tail).withColumn("_prev", previous).where("_new")
    return found.select(*_SAMPLE_COLS, cap_speed(speed, cap).alias("speed"))


def last_samples(samples: DataFrame) -> DataFrame:
    """Each player's last sample in each match."""
    last = F.max_by(F.struct(*FRAME_ORDER, "slot", "x", "y"), F.struct(*FRAME_ORDER, "slot"))
    return samples.groupBy("match_key", "player_id").agg(last.alias("s")).select("match_key", "player_id", "s.*").select(*_SAMPLE_COLS)
