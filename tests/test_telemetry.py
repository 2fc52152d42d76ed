"""Telemetry decoding, touches and passes checked against the plain-Python models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import brute
from pitchflow.operators import possession
from pitchflow.plans import telemetry as jobs
from pitchflow.session import read_table
from pitchflow.sources import telemetry as tel


@pytest.fixture(scope="module")
def model(small):
    rows = brute.load(small, "telemetry")
    return brute.decode(rows)


@pytest.fixture(scope="module")
def frames(spark, small):
    return tel.accepted_frames(read_table(spark, small, "telemetry")).cache()


def test_decode_matches_model(spark, small, model, frames):
    good, bad = model
    got = {(r.partition, r.offset) for r in frames.select("partition", "offset").collect()}
    assert got == {(f["partition"], f["offset"]) for f in good}
    rejects = jobs.telemetry_rejects(spark, small).collect()
    assert {(r.partition, r.offset, r.reason) for r in rejects} == {(b["partition"], b["offset"], b["reason"]) for b in bad}


def test_decoded_players_are_cleaned(model, frames):
    good, _ = model
    want = {(f["partition"], f["offset"]): [p[0] for p in f["players"]] for f in good}
    for r in frames.select("partition", "offset", "players").collect():
        assert [p["id"] for p in r.players] == want[(r.partition, r.offset)]


def test_nearest_player_matches_model(model, frames):
    good, _ = model
    want = {(f["partition"], f["offset"]): brute.nearest(f) for f in good}
    for r in possession.nearest_player(frames).collect():
        d, pid, team = want[(r.partition, r.offset)]
        assert r.player_id == pid and r.team == team
        assert math.isclose(r.dist, d, rel_tol=0, abs_tol=1e-12)


def test_passes_match_model(spark, small, model):
    good, _ = model
    got = jobs.telemetry_passes(spark, small).collect()
    key = lambda p: (p["match_key"], p["partition"], p["offset"], p["from_player"], p["to_player"], p["team"])
    assert sorted(map(key, (r.asDict() for r in got))) == sorted(map(key, brute.passes(good)))


def test_slice_width_does_not_change_passes(frames):
    """The sliced ordered scans give the same passes however the time axis is cut."""
    touches = possession.ball_touches(frames)
    cols = ["match_key", "partition", "offset", "from_player", "to_player"]
    a = possession.detect_passes(touches, slice_ms=1_000).select(*cols)
    b = possession.detect_passes(touches, slice_ms=10**12).select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_messages_of_one_row_group_are_shared_among_tasks(spark, tmp_path):
    """One task reads a whole row group, but decoding it is work for many."""
    rows = spark.range(1000).selectExpr("encode('1', 'utf-8') key", "encode('{}', 'utf-8') value", "'t' topic", "0 partition", "id offset")
    rows.coalesce(1).write.parquet(f"{tmp_path}/telemetry.parquet")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # so few rows would be put together again
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes = jobs.messages_of(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in sizes) == 1000
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 500


def test_messages_are_parsed_once(spark, small):
    """One reading of the JSON gives the frame and tells whether the text is one whole object."""
    plan = tel.parse_frames(read_table(spark, small, "telemetry"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_text_around_a_frame_and_values_of_wrong_types(spark):
    """Messages made up for this test: a frame with damage in one place each."""
    frame = '{"timestamp": 5, "ball": {"x": 1.5, "y": 2, "z": 0}, "players": [{"id": "A", "x": 1, "y": 2}, {"id": "B", "x": 3, "y": 4}]}'
    cases = {
        frame: (None, 5, ["A", "B"]),
        f" {frame}\n": (None, 5, ["A", "B"]),
        frame + "{}": ("not_json",),
        f"{frame},{frame}": ("not_json",),
        frame + "]": ("not_json",),
        frame[:-1]: ("not_json",),
        f"[{frame}]": ("not_json",),
        "{}": ("bad_timestamp",),
        frame.replace("5,", '"soon",', 1): ("bad_timestamp",),
        frame.replace("1.5", "NaN"): ("bad_ball",),
        frame.replace('"x": 1,', '"x": NaN,'): (None, 5, ["B"]),
        frame.replace('"x": 1,', '"x": -Infinity,'): (None, 5, ["B"]),
        frame.replace('"x": 1,', ""): (None, 5, ["B"]),
        frame.replace('{"id": "A", "x": 1, "y": 2}', "null"): (None, 5, ["B"]),
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "offset bigint, text string").selectExpr(
        "CAST('7' AS BINARY) AS key", "CAST(text AS BINARY) AS value", "'t' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp"
    )
    got = {r.offset: (r.reason,) if r.reason else (None, r.ts_ms, [p.id for p in r.players]) for r in tel.parse_frames(rows).collect()}
    assert got == dict(enumerate(cases.values()))
