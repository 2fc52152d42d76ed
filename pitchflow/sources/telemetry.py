"""Decode the ``player_telemetry`` topic into typed frames and quarantine unusable messages.

A topic record carries ``key`` (the match id as text), ``value`` (one JSON frame) and its
position ``(topic, partition, offset)``. Re-reads of one position are the same message and
collapse to one row. The JSON is read once, with the fixed frame schema, in a way that also tells
whether the text is one whole object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchflow import schemas
from pitchflow.operators.sequence import evaluate_once

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: repeated reads of a position are copies."""
    return raw.dropDuplicates(MESSAGE_KEY)


def _with_end(text: Column, schema: T.StructType) -> Column:
    """``text`` read as JSON of ``schema`` and followed by an empty object, in one array.

    ``from_json`` ignores what follows an object, but here it changes the number of elements.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema))


def _is_one(both: Column) -> Column:
    """Whether the text that :func:`_with_end` read was one object and nothing else."""
    return F.coalesce((F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull(), F.lit(False))


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else."""
    return _is_one(_with_end(text, T.StructType([T.StructField("_", T.StringType())])))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _usable_player(p: Column) -> Column:
    """Whether both coordinates are finite. Null, which a filter drops, if one is missing; NaN is above infinity."""
    infinity = F.lit(float("inf"))
    return (F.abs(p["x"]) < infinity) & (F.abs(p["y"]) < infinity)


def parse_frames(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Parse each message and classify it.

    Adds ``match_key``, ``arrived``, ``ts_ms``, ``ball``, ``players`` (cleaned: players
    without finite x and y removed, order kept) and ``reason`` (null for an accepted frame).
    ``keep_value`` keeps the raw bytes, which copy detection compares.
    """
    text = F.col("value").cast("string")
    d = evaluate_once(
        messages.select(
            F.col("key").cast("string").alias("match_key"),
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("arrived"),
            "value",
        ),
        ["match_key", "topic", "partition", "offset", "arrived", "value"],
        both=_with_end(text, schemas.FRAME_MESSAGE),
    )
    empty = F.col("value").isNull() | (F.length("value") == 0)
    utf8 = F.is_valid_utf8(text)
    m = F.get("both", F.lit(0))
    ball = m["ball"]
    ball_ok = ball.isNotNull() & _finite(ball["x"]) & _finite(ball["y"])
    players = F.filter(m["players"], _usable_player)

    def reason_of(df):
        return (
            F.when(empty, F.lit("empty"))
            .when(~utf8 | ~_is_one(F.col("both")), F.lit("not_json"))
            .when(m["timestamp"].isNull(), F.lit("bad_timestamp"))
            .when(~ball_ok, F.lit("bad_ball"))
            .when(F.coalesce(F.size("players"), F.lit(-1)) < 1, F.lit("no_players"))
        )
    keep = ["match_key", "topic", "partition", "offset", "arrived"]
    cleaned = evaluate_once(d, [*keep, "value", "both"], players=players)
    return cleaned.select(
        *keep,
        m["timestamp"].alias("ts_ms"),
        ball.alias("ball"),
        "players",
        reason_of(cleaned).alias("reason"),
        *(["value"] if keep_value else []),
    )


def decode_telemetry(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a telemetry topic into accepted frames and rejects.

    Returns ``(frames, rejects)``. ``frames`` has ``match_key, partition, offset, arrived,
    ts_ms, ball, players`` (and ``topic``); ``rejects`` has ``match_key, partition, offset,
    reason``. Redelivered copies (a new offset) stay separate messages.
    """
    parsed = distinct_messages(parse_frames(raw))
    frames = parsed.where(F.col("reason").isNull()).drop("reason")
    rejects = parsed.where(F.col("reason").isNotNull()).select("match_key", "topic", "partition", "offset", "reason")
    return frames, rejects


def accepted_frames(raw: DataFrame) -> DataFrame:
    """Accepted frames only, in the columns of :func:`decode_telemetry`."""
    return decode_telemetry(raw)[0]


def write_decoded(raw: DataFrame, frames_path: str, rejects_path: str, mode: str = "overwrite") -> None:
    """Decode once and write the accepted frames and the quarantine as two Parquet tables.

    The parse is persisted for the two writes, so the JSON is read once; a lost executor
    recomputes its share from the topic.
    """
    parsed = distinct_messages(parse_frames(raw)).persist()
    try:
        parsed.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(frames_path)
        parsed.where(F.col("reason").isNotNull()).select(
            "match_key", "topic", "partition", "offset", "reason"
        ).write.mode(mode).parquet(rejects_path)
    finally:
        parsed.unpersist()


def redelivery_groups(raw: DataFrame) -> DataFrame:
    """Collapse redelivered frames: same key (null equal to null) and byte-identical value.

    One row per group of copies among accepted messages, named by its copy with the smallest
    ``(partition, offset)``, with the copy count and first and last broker timestamps.
    """
    parsed = parse_frames(distinct_messages(raw), keep_value=True).where(F.col("reason").isNull())
    return (
        parsed.groupBy("match_key", "value")
        .agg(
            F.min(F.struct("partition", "offset", "ts_ms")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived").alias("first_arrived"),
            F.max("arrived").alias("last_arrived"),
        )
        .select(
            "match_key",
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            F.col("first.ts_ms").alias("ts_ms"),
            "copies",
            "first_arrived",
            "last_arrived",
        )
    )
