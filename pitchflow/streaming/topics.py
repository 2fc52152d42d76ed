"""Topics that jobs publish to and read from: Kafka, or a folder of files with the same records.

A job that stops after it has sent a batch sends that batch again when it resumes. So each message
carries an id in its headers, the same each time it is sent, and :func:`delivered_once` keeps one
record of each.

Messages have the text columns ``key`` and ``value`` and the number ``seq``, which rises with each
message of a key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchflow.operators.sequence import null_safe_join
from pitchflow.schemas import HEADERS, TOPIC_RECORD
from pitchflow.streaming.replay import replay_topic
from pitchflow.streaming.sources import BATCH_FILES, FILE_MESSAGES, read_kafka_topic

#: The header that holds a message's id.
MESSAGE_ID = "message_id"

RECORD = T.StructType([*TOPIC_RECORD.fields, HEADERS])


def _record_fields() -> list[Column]:
    """``key``, ``value`` and ``headers`` in the types of a topic's records."""
    name = F.concat_ws("/", F.col("seq").cast("string"), "key")
    headers = F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), F.encode(name, "utf-8").alias("value")))
    return [F.encode("key", "utf-8").alias("key"), F.encode("value", "utf-8").alias("value"), headers.alias("headers")]


def delivered_once(records: DataFrame) -> DataFrame:
    """One record of each message, the first one sent; records without an id are all kept."""
    sent = F.get(F.filter("headers", lambda h: h["key"] == MESSAGE_ID), F.lit(0))["value"]
    position = F.struct("partition", "offset")
    named = records.withColumns({"_id": sent, "_own": F.when(sent.isNull(), position)})
    first = named.groupBy("topic", "key", "_id", "_own").agg(F.min_by(F.struct(*records.columns), position).alias("record"))
    return first.select("record.*")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a Kafka cluster; needs Spark's Kafka connector."""

    name: str
    servers: str

    def publish(self, messages: DataFrame) -> None:
        sink = messages.select(*_record_fields()).write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        sink.option("topic", self.name).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_kafka_topic(spark, self.servers, self.name, includeHeaders="true")

    def records(self, spark: SparkSession) -> DataFrame:
        """All records that the topic holds now."""
        source = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return source.option("subscribe", self.name).option("includeHeaders", "true").load()


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as files under ``path``, which every executor must reach.

    Each key has its own partition and its records rise in offset with ``seq``. What is published at
    once appears at once, in files that a stream reads in this order. Nothing is ever removed.
    """

    name: str
    path: str
    partitions: int = 4

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages``, which are computed twice if they aren't stored yet."""
        spark = messages.sparkSession
        part = F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int")
        # Offsets leave room for all keys of a partition at each seq, so only the keys are numbered.
        by_key = Window.partitionBy("partition").orderBy("key")
        places = messages.select("key").distinct().withColumn("partition", part).withColumn("place", F.row_number().over(by_key))
        # A stream publishes often, and each broadcast would go through the driver.
        placed = null_safe_join(messages.select("key", "value", "seq"), places.hint("merge"), ["key"])
        offset = F.shiftleft(F.col("seq").cast("long"), 32) + F.col("place")
        records = placed.select(
            *_record_fields(),
            F.lit(self.name).alias("topic"),
            "partition",
            offset.alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        files = 1 + messages.count() // FILE_MESSAGES
        path, name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, uuid.uuid4().hex
        # Readers skip names that start with an underscore.
        replay_topic(records, f"{self.path}/_{name}", files, order=("offset", "partition"))
        fs = path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.rename(path(f"{self.path}/_{name}"), path(f"{self.path}/{name}"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """A stream that takes a bounded number of files at a time."""
        files = spark.readStream.schema(RECORD).option("recursiveFileLookup", True).option("maxFilesPerTrigger", BATCH_FILES)
        return files.parquet(self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        """All records that the topic holds now."""
        return spark.read.schema(RECORD).option("recursiveFileLookup", True).parquet(self.path)
