"""From real tracking files through the telemetry topic to the insight topic."""

from __future__ import annotations

import os
import signal
import threading
import time
from pathlib import Path

import pytest

import brute
from pitchflow.plans import live
from pitchflow.session import scratch_path
from pitchflow.sources import tracking_csv as tc
from pitchflow.sources.tracking_files import read_tracking_files
from pitchflow.streaming import run
from pitchflow.streaming.topics import FolderTopic, delivered_once


@pytest.fixture(scope="module")
def lines(data_root):
    return brute.load(f"{data_root}/sf0.01", "tracking_csv")


@pytest.fixture(scope="module")
def files(lines, tmp_path_factory):
    """The lines as files, with others beside them that don't belong to a match."""
    root = tmp_path_factory.mktemp("files")
    for row in sorted(lines, key=lambda r: r["line_no"]):
        path = root / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", newline="") as f:
            f.write(row["line"] + "\n")
    (root / "notes.csv").write_text("not a tracking file\n")
    return str(root)


@pytest.fixture(scope="module")
def messages(spark, lines):
    """Each match's frames as messages, from the table of lines."""
    table = spark.createDataFrame([(r["file_path"], r["line_no"], r["line"]) for r in lines], "file_path string, line_no long, line string")
    return tc.telemetry_messages(tc.ingest_frames(table)).checkpoint()


def _expected(messages):
    """The last insight of each match, by the plain models of the live reader and of the metrics."""
    frames = []
    for m in messages.collect():
        frame = brute.classify(m.value.encode())[1]
        if frame:
            frames.append(frame | {"match_key": m.key, "partition": 0, "offset": m.seq, "arrived": 0})
    found = {}
    for p in sorted(brute.live_passes(frames), key=lambda p: p["offset"]):
        found.setdefault(p["match_key"], []).append(p)
    out = {}
    for key, passes in found.items():
        edges = sorted({(p["from_player"], p["to_player"]) for p in passes[-200:]})
        influence = {k: pytest.approx(v) for k, v in brute.pagerank(edges).items()}
        out[key] = (len(passes[-200:]), brute.triangles(edges), influence, passes[-1]["team"])
    return out


def _insights(rows):
    return {str(r[0]): tuple(r[1:]) for r in rows.collect()}


def test_lines_of_files_that_are_read_in_blocks(spark, files, lines):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        assert max(os.path.getsize(p) for p in Path(files).rglob("*.csv")) > 60_000
        got = read_tracking_files(spark, files).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted((r["file_path"], r["line_no"], r["line"]) for r in lines)


def test_insights_of_tracking_files(spark, files, messages):
    want = _expected(messages)
    assert want and _insights(live.tracking_files_to_insights(spark, files)) == want


def test_a_batch_that_is_sent_again_is_read_once(spark):
    topic = FolderTopic("sent", scratch_path(spark, "topic"))
    rows = [("a", "1", 0), ("b", "1", 0), (None, "1", 0), ("a", "1", 1)]
    for batch in (rows[:3], rows[:3], rows[3:]):
        topic.publish(spark.createDataFrame(batch, "key string, value string, seq long"))
    assert topic.records(spark).count() == 7
    got = delivered_once(topic.records(spark)).orderBy("key", "offset").collect()
    assert [(r.key and r.key.decode(), r.value.decode(), r.offset >> 32) for r in got] == [(None, "1", 0), ("a", "1", 0), ("a", "1", 1), ("b", "1", 0)]
    assert len({(r.partition, r.offset) for r in got}) == 4
