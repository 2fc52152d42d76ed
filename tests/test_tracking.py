"""Tracking-file jobs: the frames table merge and player speeds against literal models."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchflow.plans import tracking
from pitchflow.sources import tracking_csv as tc

FRAME_KEY = ["match_id", "frame_id"]


def _frames(spark, folder):
    return tc.ingest_frames(tracking.lines_of(spark, folder)).select(
        "match_id", "frame_id", "ts_ms", "ball", "ball_imputed", "players"
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replaces_whole_matches(spark, data_root):
    folder = f"{data_root}/odd"
    frames = _frames(spark, folder).cache()
    want = _rows(frames)
    matches = sorted(r[0] for r in frames.select("match_id").distinct().collect())
    assert len(matches) >= 2
    path = tempfile.mkdtemp(prefix="frames-table-")
    first, rest = matches[0], matches[1:]
    # A first ingest of one match that is longer than the files that arrive later.
    longer = frames.where(F.col("match_id") == first).unionByName(
        frames.where(F.col("match_id") == first).withColumn("frame_id", F.col("frame_id") + 10**6)
    )
    tracking.merge_match_frames(spark, path, longer)
    out = tracking.merge_match_frames(spark, path, frames.where(F.col("match_id").isin(rest)))
    assert out.count() == longer.count() + frames.where(F.col("match_id").isin(rest)).count()
    out = tracking.merge_match_frames(spark, path, frames.where(F.col("match_id") == first))
    assert _rows(out) == want
    again = tracking.merge_match_frames(spark, path, frames)
    assert _rows(again) == want
    assert again.groupBy(*FRAME_KEY).count().where("count > 1").count() == 0


def test_player_speed_matches_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pos = tracking.csv_positions(spark, folder).collect()
    got = {(r.match_id, r.frame_id, r.slot): r.speed for r in tracking.csv_player_speed(spark, folder).collect()}
    by_player = {}
    for r in pos:
        by_player.setdefault((r.match_id, r.player_id), []).append(r)
    checked = 0
    for samples in by_player.values():
        samples.sort(key=lambda r: (r.frame_id, r.slot))
        for i, r in enumerate(samples):
            earlier = [s for s in samples[:i] if s.frame_id < r.frame_id]
            v = 0.0
            if earlier:
                p = earlier[-1]
                dt = r.ts_ms - p.ts_ms
                if dt > 0:
                    v = math.sqrt((r.x - p.x) ** 2 + (r.y - p.y) ** 2) / (dt / 1000)
            want = math.floor(min(v, 12.0) * 100 + 0.5) / 100
            assert got[(r.match_id, r.frame_id, r.slot)] == pytest.approx(want, abs=1e-9)
            checked += 1
    assert checked == len(pos) > 0


def test_repeated_player_in_one_frame(spark):
    """Both samples of a frame are measured from the frame before, also across slices of frames."""
    later = tc.FRAME_SLICE
    at = [(0, 0, 0, 0.0), (1, 1000, 0, 1.0), (1, 1000, 1, 2.0), (later, 2000, 0, 5.0), (later, 2000, 1, 3.0)]
    rows = [(1, frame, ms, slot, "Home_7", x, 0.0) for frame, ms, slot, x in at]
    samples = spark.createDataFrame(rows, "match_id long, frame_id long, ts_ms long, slot int, player_id string, x double, y double")
    got = {(r.frame_id, r.slot): r.speed for r in tc.player_speed(samples).collect()}
    assert got == {(0, 0): 0.0, (1, 0): 1.0, (1, 1): 2.0, (later, 0): 3.0, (later, 1): 1.0}
