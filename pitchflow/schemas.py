"""Record layouts of the telemetry, insight and frame tables."""

from __future__ import annotations

from pyspark.sql import types as T

BALL = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("z", T.DoubleType())]
)

PLAYER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("vel", T.DoubleType()),
    ]
)

PLAYERS = T.ArrayType(PLAYER)

# One telemetry frame as the producers send it.
FRAME_MESSAGE = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("ball", BALL),
        T.StructField("players", PLAYERS),
    ]
)

INSIGHT_MESSAGE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("triangles", T.MapType(T.StringType(), T.LongType())),
        T.StructField("influence", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("possessionTeam", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Topic records as a Kafka source returns them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: A record's headers, as a Kafka source returns them on demand.
HEADERS = T.StructField(
    "headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))
)

FRAME_COLUMNS = ["match_key", "partition", "offset", "arrived", "ts_ms", "ball", "players"]
FRAME_ORDER = ["ts_ms", "partition", "offset"]
ARRIVAL_ORDER = ["arrived", "partition", "offset"]
