"""Jobs over the telemetry topic: decoding, touches, possession, passes, speeds and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchflow.operators import motion, possession, reports
from pitchflow.operators import graph as G
from pitchflow.session import read_table, scratch_path, written
from pitchflow.sources import telemetry as tel

FRAME_OUT = ["match_key", "partition", "offset", "arrived", "ts_ms", "ball", "players"]


def messages_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of the ``telemetry`` table, shared out evenly among tasks for decoding.

    A file's row groups are each read by one task, and one of them may hold a million messages.
    Repeated reads of a position meet in one task, so dropping them needs no further exchange.
    """
    return read_table(spark, base_dir, "telemetry").repartition(*tel.MESSAGE_KEY)


def frames_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted telemetry frames of the ``telemetry`` table."""
    return tel.accepted_frames(messages_of(spark, base_dir))


def nearest_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player nearest the ball in every accepted frame.

    Messages are reduced to these few columns before repeated reads are dropped, and the rows are
    written once, as the ordered scans of a match read them several times.
    """
    frames = tel.parse_frames(messages_of(spark, base_dir)).where(F.col("reason").isNull())
    near = possession.nearest_player(frames, ["topic", *possession.FRAME_ID])
    return written(near.distinct().drop("topic"), "nearest")


def touches_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return possession.touches_of(nearest_of(spark, base_dir))


def telemetry_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the topic, write accepted frames and the quarantine, and return the frames table."""
    base = scratch_path(spark, "telemetry_decode")
    tel.write_decoded(messages_of(spark, base_dir), f"{base}/frames", f"{base}/rejects")
    return spark.read.parquet(f"{base}/frames").select(*FRAME_OUT)


def telemetry_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot be used as frames, with the first failing reason."""
    _, rejects = tel.decode_telemetry(messages_of(spark, base_dir))
    return rejects.select("match_key", "partition", "offset", "reason")


def telemetry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per group of redelivered copies of a frame message."""
    return tel.redelivery_groups(messages_of(spark, base_dir))


def late_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames a live reader keeps and drops as late, per match."""
    return motion.late_frames(frames_of(spark, base_dir))


def telemetry_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player sample of every accepted frame, with the sender's speed."""
    return motion.positions(frames_of(spark, base_dir))


def nearest_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player nearest the ball in every accepted frame."""
    return nearest_of(spark, base_dir)


def ball_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames whose nearest player is within the touch radius."""
    return touches_of(spark, base_dir)


def possession_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touch-level possessor of every accepted frame."""
    return possession.possession_timeline(nearest_of(spark, base_dir))


def passes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return possession.telemetry_passes(touches_of(spark, base_dir))


#: Passes of one match in this much time are written by one task.
WRITE_MS = 600_000


def telemetry_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every completed pass, appended to a passes table clustered by match and time; returns the table."""
    path = scratch_path(spark, "passes")
    passes = passes_of(spark, base_dir)
    passes.repartition("match_key", F.floor(F.col("ts_ms") / WRITE_MS)).sortWithinPartitions("match_key", "ts_ms", "partition", "offset").write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path)


def possession_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of touches by one team, with duration, touches and passes."""
    return possession.possession_spells(touches_of(spark, base_dir))


def positions_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player samples of frames that are written once, for scans that read them several times."""
    return motion.positions(written(frames_of(spark, base_dir).select(*FRAME_OUT), "frames"))


def telemetry_player_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed speed of every player sample, in data time."""
    s = motion.with_step(positions_of(spark, base_dir))
    return s.select("match_key", "partition", "offset", "slot", "player_id", "ts_ms", "speed")


def player_distance_covered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance covered, samples and top speed per player and match."""
    return motion.distance_covered(motion.with_step(positions_of(spark, base_dir)))


def speed_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate speed percentiles per player and match."""
    return motion.speed_quantiles(motion.with_step(positions_of(spark, base_dir)))


def telemetry_frame_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct frame times, steps above 40 ms and the longest step per match."""
    return motion.frame_gaps(frames_of(spark, base_dir))


def match_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match clock text of every accepted frame."""
    return motion.with_match_clock(frames_of(spark, base_dir)).select("match_key", "partition", "offset", "ts_ms", "clock")


def player_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every player id per match with jersey, side and sample counts."""
    return reports.player_directory(motion.positions(frames_of(spark, base_dir)))


def latest_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent accepted frame per match."""
    return reports.latest_frame(frames_of(spark, base_dir))


def team_lineup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both team lists of each match's latest frame."""
    return reports.team_lineup(reports.latest_frame(frames_of(spark, base_dir)))


def possession_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team of the last pass beside the team of the last touch, per match."""
    touches = touches_of(spark, base_dir)
    return possession.possession_team(possession.detect_passes(touches), touches)


def possession_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possession share per match, crediting frames by the latest visible pass."""
    near = nearest_of(spark, base_dir)
    return possession.possession_share(near, possession.telemetry_passes(possession.touches_of(near)))


def telemetry_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted passing matrix over each whole match."""
    return possession.pass_counts(passes_of(spark, base_dir)).select(
        "match_key", "from_player", "to_player", "team", "passes", "first_ms", "last_ms"
    )


def pass_progress(spark: SparkSession, base_dir: str, trigger_ms: int = 5000, n: int = G.WINDOW_PASSES) -> DataFrame:
    """Passes per trigger interval and the window size reached, per match."""
    passes = passes_of(spark, base_dir)
    per = passes.groupBy("match_key", ((F.floor(F.col("ts_ms") / trigger_ms) + 1) * trigger_ms).alias("as_of_ms")).agg(
        F.count(F.lit(1)).alias("new_passes")
    )
    w = Window.partitionBy("match_key").orderBy("as_of_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per.withColumn("total_passes", F.sum("new_passes").over(w))
    return out.select(
        "match_key", F.col("as_of_ms").cast("bigint"), "new_passes", "total_passes", F.least("total_passes", F.lit(n)).alias("window_size")
    )
