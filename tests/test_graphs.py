"""Pass-graph metrics against literal models: both solvers, small built graphs and real windows.

The per-task solver (one graph per ``applyInPandas`` group) and the join-based solver used for
oversized graphs must give the same triangles and influence as a brute-force model.
"""

from __future__ import annotations

import random

import pytest

from pitchflow.operators import graph as G
from pitchflow.plans import archive, graphs

from graph_model import metrics_by_key

SCHEMA = "match_key string, from_player string, to_player string"

# Small built graphs with odd shapes: a single edge, a 3-cycle, a sink, a duplicate edge,
# an edge with its reverse, a self pass and a graph keyed by null.
BUILT = [
    ("single", "A", "B"),
    ("cycle", "A", "B"),
    ("cycle", "B", "C"),
    ("cycle", "C", "A"),
    ("mixed", "p1", "p2"),
    ("mixed", "p2", "p1"),
    ("mixed", "p2", "p3"),
    ("mixed", "p3", "p1"),
    ("mixed", "p3", "p4"),
    ("mixed", "p4", "p5"),
    ("mixed", "p5", "p5"),
    ("mixed", "p1", "p4"),
    (None, "x", "y"),
    (None, "y", "z"),
    (None, "z", "x"),
    (None, "x", "z"),
]


def _random_graphs(seed: int, n_graphs: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for g in range(n_graphs):
        players = [f"g{g}p{i}" for i in range(rng.randint(3, 22))]
        for _ in range(rng.randint(2, 120)):
            a, b = rng.sample(players, 2)
            rows.append((f"m{g}", a, b))
    return rows


def _collect(df):
    return {(r["match_key"], r["player_id"]): (r["triangles"], r["influence"]) for r in df.collect()}


def _check(got, want):
    assert set(got) == set(want)
    for k, (tri, inf) in want.items():
        assert got[k][0] == tri, k
        assert got[k][1] == pytest.approx(inf, rel=1e-9, abs=1e-12), k


def test_documented_examples(spark):
    edges = spark.createDataFrame(BUILT[:4], SCHEMA)
    got = _collect(G.graph_metrics(edges))
    assert got[("single", "A")][1] == pytest.approx(0.701754, abs=1e-6)
    assert got[("single", "B")][1] == pytest.approx(1.298246, abs=1e-6)
    for p in "ABC":
        assert got[("cycle", p)] == (1, pytest.approx(1.0))


@pytest.mark.parametrize("local_limit", [G.LOCAL_LIMIT, 0])
def test_built_graphs_match_model(spark, local_limit):
    rows = BUILT + _random_graphs(7)
    edges = spark.createDataFrame(rows, SCHEMA).distinct()
    got = _collect(G.graph_metrics(edges, local_limit=local_limit))
    _check(got, metrics_by_key(set(rows)))


def test_mixed_sizes_split_between_solvers(spark):
    rows = _random_graphs(11, 8)
    edges = spark.createDataFrame(rows, SCHEMA).distinct()
    sizes = sorted(edges.groupBy("match_key").count().toPandas()["count"])
    limit = sizes[len(sizes) // 2]
    got = _collect(G.graph_metrics(edges, local_limit=limit))
    _check(got, metrics_by_key(set(rows)))


def test_window_metrics_match_model(spark, small):
    edges = [tuple(r) for r in graphs.pass_graph_edges(spark, small).select("match_key", "from_player", "to_player").collect()]
    want = metrics_by_key(edges)
    tri = {(r[0], r[1]): r[2] for r in graphs.window_triangles(spark, small).collect()}
    inf = {(r[0], r[1]): r[2] for r in graphs.window_pagerank(spark, small).collect()}
    assert set(tri) == set(inf) == set(want)
    for k, (t, i) in want.items():
        assert tri[k] == t
        assert inf[k] == pytest.approx(i, rel=1e-9)


def test_window_holds_last_passes(spark, small):
    window = graphs.recent_passes(spark, small, n=5).toPandas()
    assert window.groupby("match_key")["recency"].max().max() <= 5
    ranked = window.sort_values(["match_key", "recency"])
    for _, g in ranked.groupby("match_key"):
        assert list(g["recency"]) == list(range(1, len(g) + 1))
        assert g["ts_ms"].is_monotonic_decreasing


def test_archive_metrics_match_model(spark, data_root):
    folder = f"{data_root}/odd"
    clean = archive.pass_archive_clean(spark, folder).select("match_id", "from_player", "to_player").collect()
    want = metrics_by_key((r[0], r[1], r[2]) for r in clean)
    got_inf = {(r[0], r[1]): r[2] for r in archive.archive_match_pagerank(spark, folder).collect()}
    got_tri = {(r[0], r[1]): r[2] for r in archive.archive_match_triangles(spark, folder).collect()}
    assert set(got_inf) == set(got_tri) == set(want)
    for k, (t, i) in want.items():
        assert got_tri[k] == t
        assert got_inf[k] == pytest.approx(i, rel=1e-9)
    sums = {}
    for (m, _), v in got_inf.items():
        sums[m] = sums.get(m, 0.0) + v
    counts = {}
    for m, _ in got_inf:
        counts[m] = counts.get(m, 0) + 1
    for m in sums:
        assert sums[m] == pytest.approx(counts[m])


@pytest.mark.parametrize("n", [G.WINDOW_PASSES, 3])
def test_insight_history_matches_model(spark, small, n):
    import brute

    from pitchflow.plans import telemetry

    good = brute.decode(brute.load(small, "telemetry"))[0]
    by_match = {}
    for p in brute.passes(good):
        by_match.setdefault(p["match_key"], []).append(p)
    want = {}
    for key, ps in by_match.items():
        ps.sort(key=lambda p: (p["ts_ms"], p["partition"], p["offset"]))
        for as_of in sorted({(p["ts_ms"] // 5000 + 1) * 5000 for p in ps}):
            window = [p for p in ps if p["ts_ms"] < as_of][-n:]
            m = metrics_by_key((key, p["from_player"], p["to_player"]) for p in window)
            tri = {v: t for (_, v), (t, _) in m.items()}
            inf = {v: i for (_, v), (_, i) in m.items()}
            want[(key, as_of)] = (len(window), tri, inf, window[-1]["team"])
    if n == G.WINDOW_PASSES:
        got = graphs.insight_history(spark, small).collect()
    else:
        got = G.insights_over_time(telemetry.passes_of(spark, small), graphs.TRIGGER_MS, n, span=7).collect()
    assert {(r.match_key, r.as_of_ms) for r in got} == set(want)
    for r in got:
        n, tri, inf, team = want[(r.match_key, r.as_of_ms)]
        assert r.n_passes == n and r.possession_team == team
        assert dict(r.triangles) == tri
        assert set(r.influence) == set(inf)
        for v, x in inf.items():
            assert r.influence[v] == pytest.approx(x, rel=1e-9)


def test_encoded_insight_round_trips(spark, small):
    import json

    history = {(r.match_key, r.as_of_ms): r for r in graphs.insight_history(spark, small).collect()}
    encoded = graphs.encode_insight(spark, small).collect()
    assert {(r.match_key, r.as_of_ms) for r in encoded} == set(history)
    for r in encoded:
        msg = json.loads(r.value)
        h = history[(r.match_key, r.as_of_ms)]
        assert msg["type"] == "graph_metrics" and msg["match_key"] == h.match_key and msg["as_of_ms"] == h.as_of_ms
        assert msg["triangles"] == dict(h.triangles) and list(msg["triangles"]) == sorted(msg["triangles"])
        assert msg["influence"] == pytest.approx(dict(h.influence))
        assert msg["possessionTeam"] == h.possession_team


def test_encoding_escapes_names_and_keeps_nulls(spark):
    # Made-up player ids with a quote and a backslash, and an insight with no team.
    row = [("7", 5000, 2, {'O"Neil': 1, "b\\c": 0}, {'O"Neil': 1.25, "b\\c": 0.75}, None)]
    schema = "match_key string, as_of_ms bigint, n_passes bigint, triangles map<string,bigint>, influence map<string,double>, possession_team string"
    import json

    value = graphs.encode_insights(spark.createDataFrame(row, schema)).first().value
    msg = json.loads(value)
    assert msg["possessionTeam"] is None and "possessionTeam" in msg
    assert msg["triangles"] == {'O"Neil': 1, "b\\c": 0}
    assert list(msg["influence"]) == sorted(msg["influence"])


def test_possession_share_matches_model(spark, small):
    import math

    import brute

    from pitchflow.plans import telemetry

    good = brute.decode(brute.load(small, "telemetry"))[0]
    passes = {}
    for p in brute.passes(good):
        passes.setdefault(p["match_key"], []).append(p)
    want = {}
    for key, fs in brute.by_match(good).items():
        ps = sorted(passes.get(key, []), key=lambda p: (p["ts_ms"], p["partition"], p["offset"]))
        home = away = 0
        for f in fs:
            team = None
            for p in ps:
                if (p["ts_ms"] // 5000 + 1) * 5000 <= f["ts_ms"]:
                    team = p["team"]
            home += team == "Home"
            away += team == "Away"
        pct = math.floor(home / max(home + away, 1) * 100 + 0.5)
        want[key] = (home, away, pct, 100 - pct)
    got = {r.match_key: (r.home_frames, r.away_frames, r.home_pct, r.away_pct) for r in telemetry.possession_share(spark, small).collect()}
    assert got == want


def test_passes_of_players_without_an_id(spark):
    """They count as one vertex that the maps leave out, whichever way a graph is solved."""
    rows = [("a", i, 0, i, f, t, "Home") for i, (f, t) in enumerate([("x", None), (None, "y"), ("y", "x"), ("x", "z")])]
    rows += [("b", 9, 0, 9, None, None, "Away"), (None, 1, 0, 1, "x", "y", None)]
    passes = spark.createDataFrame(rows, "match_key string, ts_ms long, partition int, offset long, from_player string, to_player string, team string")
    want = {"a": {"x": 1, "y": 1, "z": 0}, "b": {}, None: {"x": 0, "y": 0}}
    final = G.window_insights(G.recent_passes(passes)).collect()
    history = G.insights_over_time(passes).collect()
    for got in (final, history):
        assert {r.match_key: r.triangles for r in got} == want
        assert all(set(r.influence) == set(r.triangles) for r in got)
    edges = passes.select("match_key", "from_player", "to_player").distinct()
    small = {(r.match_key, r.player_id): (r.triangles, round(r.influence, 9)) for r in G.graph_metrics(edges).collect()}
    assert small["a", None][0] == 1
    assert small == {(r.match_key, r.player_id): (r.triangles, round(r.influence, 9)) for r in G.graph_metrics(edges, local_limit=0).collect()}


def test_last_insight_of_the_archive_history(spark, small):
    """At its last boundary, a match shows its end-of-match insight."""
    from pitchflow.plans import archive

    history = {}
    for r in archive.archive_insight_history(spark, small).collect():
        history.setdefault(r.match_id, []).append(r)
    final = archive.archive_window_insight(spark, small).collect()
    assert {r.match_id for r in final} == set(history)
    for r in final:
        last = max(history[r.match_id], key=lambda h: h.as_of_ms)
        assert (last.triangles, last.possession_team) == (r.triangles, r.possession_team)
        assert last.influence == pytest.approx(r.influence)
        assert [h.n_passes for h in sorted(history[r.match_id], key=lambda h: h.as_of_ms)] == sorted(h.n_passes for h in history[r.match_id])
