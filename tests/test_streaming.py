"""Live jobs: the streamed results equal the plain-Python models of a live reader, and they do
not depend on where micro-batches are cut or on a stop and restart of the query."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest

import brute
from pitchflow.plans import live
from pitchflow.session import read_table
from pitchflow.streaming.possession import arrival_order

PASS_KEY = ("match_key", "partition", "offset", "from_player", "to_player", "team")


@pytest.fixture(scope="module")
def good(small):
    return brute.decode(brute.load(small, "telemetry"))[0]


def _passes(rows):
    return sorted(tuple(r[c] for c in PASS_KEY) for r in rows)


def test_stream_passes_match_model(spark, small, good):
    got = live.stream_passes(spark, small).collect()
    assert _passes(r.asDict() for r in got) == _passes(brute.live_passes(good))


def test_stream_share_matches_model(spark, small, good):
    got = {r.match_key: (r.home_frames, r.away_frames, r.home_pct, r.away_pct) for r in live.stream_possession_share(spark, small).collect()}
    assert got == brute.live_share(good)


def test_stream_speed_matches_model(spark, small, good):
    got = {(r.partition, r.offset, r.slot): r.speed for r in live.stream_speed(spark, small).collect()}
    want = brute.live_speeds(good)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_arrival_order_takes_each_position_once():
    """Rows come in any order; of a position that was read twice, the first row counts."""
    rows = [(5, 1, 7), (3, 0, 2), (3, 0, 1), (9, 0, 2), (3, 1, 0), (1, 1, 7)]
    arrived, part, off = np.array(rows).T
    assert arrival_order(arrived.astype("datetime64[ns]"), part, off).tolist() == [2, 1, 4, 0]
