"""As-of joins, and tables whose single rows are corrected."""

from __future__ import annotations

import pytest

import brute
import feed_model
from pitchflow.operators.asof import asof_join
from pitchflow.plans import live
from pitchflow.session import scratch_path
from pitchflow.tables import KeyedReplaceTable


@pytest.mark.parametrize("slice_ms", [2, 1000])
def test_asof_join_of_small_rows(spark, slice_ms):
    """Equal times, ties in the right table, missing keys and clashing column names."""
    left = [("a", t, t) for t in (0, 1, 5, 5, 9)] + [("b", 3, 0), (None, 3, 0), ("c", 3, 1)]
    right = [("a", 1, 1), ("a", 5, 1), ("a", 5, 2), ("a", 10, 1), ("b", 4, 1), (None, 1, 1), ("c", -7, 1)]
    joined = asof_join(spark.createDataFrame(left, "k string, t long, v long"), spark.createDataFrame(right, "k string, t long, v long"), ["k"], "t", ["t", "v"], slice_ms)
    want = [(*row, max((r for r in right if row[0] is not None and r[0] == row[0] and r[1] <= row[1]), key=lambda r: r[1:], default=None)) for row in left]
    assert sorted(((*r[:3], r.match and tuple(r.match)) for r in joined.collect()), key=repr) == sorted(want, key=repr)


def _rows(df):
    return sorted((tuple(r[c] for c in ("match_key", "partition", "offset", "ts_ms", "from_player", "to_player", "team")) for r in df.collect()), key=repr)


def test_recorded_passes_become_those_of_the_archive(spark, data_root):
    folder = f"{data_root}/sf0.01"
    good = brute.decode(brute.load(folder, "telemetry"))[0]
    recorded, archive = ({(p["partition"], p["offset"]): p for p in ps} for ps in (brute.live_passes(good), brute.passes(good)))
    want = {}
    for key in recorded.keys() | archive.keys():
        a, b = recorded.get(key), archive.get(key)
        want[key] = "insert" if a is None else "delete" if b is None else "keep" if a["from_player"] == b["from_player"] else "update"
    got = {(r.partition, r.offset): r.action for r in live.live_pass_corrections(spark, folder).collect()}
    assert got == want and len(set(want.values())) > 1


def test_correcting_again_changes_nothing(spark):
    """Made-up passes of three matches, one of them without a key; each kind of change occurs."""
    columns = "match_key string, partition int, offset long, ts_ms long, from_player string, to_player string, team string"
    rows = [("123"[i % 3] if i % 3 else None, i % 2, i, i, f"p{i % 4}", f"p{i % 4 + 1}", "Home") for i in range(12)]
    passes = spark.createDataFrame(rows, columns)
    wrong = [r if r[2] % 3 == 1 else (*r[:4], None, *r[5:]) for r in rows if r[2] % 4] + [("7", 0, 99, 5, "x", "y", "Home"), (None, 1, 99, 5, "x", None, None)]
    table = KeyedReplaceTable(spark, scratch_path(spark, "passes"), passes.schema, "match_key")
    table.replace(spark.createDataFrame(wrong, columns))

    def correct():
        return {r.action for r in live.correct_passes(table, passes).select("action").distinct().collect()}

    assert correct() == {"keep", "insert", "update", "delete"}
    assert _rows(table.read()) == _rows(passes)
    versions = table.manifests.versions()
    assert correct() == {"keep"}
    assert table.manifests.versions() == versions and _rows(table.read()) == _rows(passes)


def test_files_of_a_keyed_table_do_not_grow_with_its_keys(spark, tmp_path):
    """Missing and empty keys stay apart, too."""
    rows = [(str(i), i) for i in range(50)] + [("", 50), (None, 51)]
    df = spark.createDataFrame(rows, "match_key string, n int").coalesce(1)
    table = KeyedReplaceTable(spark, str(tmp_path), df.schema, "match_key")
    table.replace(df)
    assert len(list(tmp_path.glob("data/**/*.parquet"))) == 1
    assert {tuple(r) for r in table.read().collect()} == set(rows)
