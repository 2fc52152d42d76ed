"""Run the live engine from the telemetry topic to the insight topic until it gets SIGTERM or SIGINT.

With Kafka: ``spark-submit --packages <Spark's Kafka connector> run.py FOLDER --servers HOST:9092``.
"""

from __future__ import annotations

import argparse
import signal
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitchflow.streaming.pipeline import TRIGGER, start_insights
from pitchflow.streaming.topics import FolderTopic, KafkaTopic


def main(arguments: Sequence[str] | None = None) -> None:
    options = argparse.ArgumentParser(description=__doc__)
    options.add_argument("folder", help="shared folder for the job's state; give it again to resume")
    options.add_argument("--servers", help="Kafka servers; without them, topics are folders under FOLDER/topics")
    options.add_argument("--telemetry", default="player_telemetry", help="topic to read")
    options.add_argument("--insights", default="tactical_insights", help="topic to publish to")
    options.add_argument("--trigger", default=TRIGGER, help="time between micro-batches")
    given = options.parse_args(arguments)

    def topic(name: str) -> KafkaTopic | FolderTopic:
        return KafkaTopic(name, given.servers) if given.servers else FolderTopic(name, f"{given.folder}/topics/{name}")

    spark = SparkSession.builder.appName("pitchflow").getOrCreate()
    stop = threading.Event()
    before = {s: signal.signal(s, lambda *_: stop.set()) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        query = start_insights(topic(given.telemetry).stream(spark), topic(given.insights), f"{given.folder}/engine", trigger=given.trigger)
        while not stop.is_set() and not query.awaitTermination(1):
            pass
        query.stop()
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


if __name__ == "__main__":
    main()
