"""The frames table keeps exactly the frames of each match's last ingest."""

from __future__ import annotations

import pytest

from pitchflow.plans import tracking
from pitchflow.session import scratch_path
from pitchflow.tables import ChangedMeanwhileError, VersionedTable

FRAME = "match_id long, frame_id long, ts_ms long, ball struct<x:double,y:double,z:double>, ball_imputed boolean, players array<struct<id:string,team:string,x:double,y:double,vel:double>>"


def _frames(spark, rows):
    return spark.createDataFrame([(m, f, t, (1.0, 2.0, 0.0), False, []) for m, f, t in rows], FRAME)


def test_merge_deletes_inserts_and_allows_nothing(spark, tmp_path):
    path = str(tmp_path / "frames")
    ids = lambda *m: spark.createDataFrame([(x,) for x in m], "match_id long")
    kept = lambda df: sorted((r["match_id"], r["frame_id"], r["ts_ms"]) for r in df.collect())
    assert kept(tracking.merge_match_frames(spark, path, _frames(spark, []), ids())) == []
    tracking.merge_match_frames(spark, path, _frames(spark, [(1, 0, 5), (1, 1, 6), (2, 0, 7)]))
    assert kept(tracking.merge_match_frames(spark, path, _frames(spark, [(1, 0, 9)]))) == [(1, 0, 9), (2, 0, 7)]
    assert kept(tracking.merge_match_frames(spark, path, _frames(spark, []), ids(2))) == [(1, 0, 9)]


def test_jobs_on_the_smallest_tables(spark, small):
    whole = tracking.csv_ingest_frames(spark, small)
    assert dict(whole.dtypes)["match_id"] == "bigint"
    merged = tracking.csv_frames_merge(spark, small)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole.collect()))
    replayed = tracking.csv_replay_telemetry(spark, small)
    assert replayed.count() == whole.count()


def test_the_second_of_two_merges_at_once_fails(spark):
    """It would undo the first, so it has to be run again."""
    table = VersionedTable(spark, scratch_path(spark, "versions"))
    assert table.read() is None and table.commit(spark.range(1)) == 0
    assert table.commit(spark.range(2), after=0) == 1
    with pytest.raises(ChangedMeanwhileError):
        table.commit(spark.range(3), after=0)
    assert table.read().count() == 2 and table.read(0).count() == 1
