"""What the telemetry, insight-topic and live jobs return, against plain models of their rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
import feed_model
from graph_model import pagerank, triangles
from pitchflow.plans import archive, graphs, live, telemetry, tracking

ORDER = ("ts_ms", "partition", "offset")


def _plain(value):
    """Rows as tuples, times in UTC, and numbers that may differ in their last digits."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (tuple, list)):
        return tuple(map(_plain, value))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return round(value, 7) if isinstance(value, float) else value


def _check(df, want):
    """``want`` has a tuple for each row, in the order of the columns."""
    assert sorted((_plain(r) for r in df.collect()), key=repr) == sorted(map(_plain, want), key=repr)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def good(folder):
    return brute.decode(brute.load(folder, "telemetry"))[0]


@pytest.fixture(scope="module")
def matches(good):
    """Each match's frames in the order of their time."""
    return brute.by_match(good)


@pytest.fixture(scope="module")
def passes(good):
    found = defaultdict(list)
    for p in sorted(brute.passes(good), key=lambda p: [p[c] for c in ORDER]):
        found[p["match_key"]].append(p)
    return found


def _samples(matches):
    """Samples of each player, with the distance and speed from the one before."""
    found = defaultdict(list)
    for key, frames in matches.items():
        for f in frames:
            for player, _, x, y, _ in f["players"]:
                own = found[key, player]
                px, py, t = own[-1][:3] if own else (x, y, f["ts_ms"])
                step, ms = math.dist((x, y), (px, py)), f["ts_ms"] - t
                own.append((x, y, f["ts_ms"], step, math.floor(min(step / ms * 1000, 12) * 100 + 0.5) / 100 if ms > 0 else 0.0))
    return found


def _jersey(player):
    parts = player.split("_")
    return parts[1] if len(parts) > 1 and parts[1] else "?"


def _label(value, digits):
    return str(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def _metrics(window):
    edges = {(p["from_player"], p["to_player"]) for p in window}
    return triangles(edges), pagerank(edges), len(edges)


def test_telemetry_dedup(spark, folder, good):
    groups = defaultdict(list)
    for f in good:
        groups[f["match_key"], f["value"]].append(f)
    want = []
    for (key, _), copies in groups.items():
        first = min(copies, key=lambda f: (f["partition"], f["offset"]))
        times = [f["arrived"] for f in copies]
        want.append((key, first["partition"], first["offset"], first["ts_ms"], len(copies), min(times), max(times)))
    _check(telemetry.telemetry_dedup(spark, folder), want)


def test_telemetry_positions(spark, folder, good):
    want = [(f["match_key"], f["partition"], f["offset"], f["ts_ms"], i, *p) for f in good for i, p in enumerate(f["players"])]
    _check(telemetry.telemetry_positions(spark, folder), want)


def test_possession_timeline_and_spells(spark, folder, matches):
    timeline, spells = [], []
    for key, frames in matches.items():
        last, own = (None, None, None), []
        for f in frames:
            distance, player, team = brute.nearest(f)
            if distance <= 2.5:
                if not own or own[-1][0] != team:
                    own.append([team, f["ts_ms"], 0, 0, 0])
                own[-1][2:] = f["ts_ms"], own[-1][3] + 1, own[-1][4] + (own[-1][3] > 0 and last[0] != player)
                last = player, team, f["ts_ms"]
            timeline.append((key, f["partition"], f["offset"], f["ts_ms"], *last))
        spells += [(key, i, *s) for i, s in enumerate(own, 1)]
    _check(telemetry.possession_timeline(spark, folder), timeline)
    _check(telemetry.possession_spells(spark, folder), spells)


def test_player_distance_and_speed_quantiles(spark, folder, matches):
    found = _samples(matches)
    want = [(*who, sum(s[3] for s in own), len(own), max(s[4] for s in own)) for who, own in found.items()]
    _check(telemetry.player_distance_covered(spark, folder), want)
    rows = telemetry.speed_quantiles_approx(spark, folder).collect()
    assert len(rows) == len(found)
    for r in rows:
        speeds = sorted(s[4] for s in found[r.match_key, r.player_id])
        assert r.samples == len(speeds)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, s in enumerate(speeds, 1) if s == value]
            assert ranks and min(abs(i - q * len(speeds)) for i in ranks) <= 0.01 * len(speeds) + 1


def test_frame_gaps_and_match_clock(spark, folder, matches):
    gaps, clock = [], []
    for key, frames in matches.items():
        times = sorted({f["ts_ms"] for f in frames})
        steps = [b - a for a, b in zip(times, times[1:])]
        gaps.append((key, len(times), sum(s > 40 for s in steps), max(steps, default=None)))
        for f in frames:
            seconds = (f["ts_ms"] - times[0]) // 1000
            clock.append((key, f["partition"], f["offset"], f["ts_ms"], f"{seconds // 60:02}:{seconds % 60:02}"))
    _check(telemetry.telemetry_frame_gaps(spark, folder), gaps)
    _check(telemetry.match_clock(spark, folder), clock)


def test_player_directory(spark, folder, matches):
    want = []
    for (key, player), own in _samples(matches).items():
        times = [s[2] for s in own]
        want.append((key, player, _jersey(player), "home" if player.startswith("Home") else "away", len(own), min(times), max(times)))
    _check(telemetry.player_directory(spark, folder), want)


def test_latest_frame_and_team_lineup(spark, folder, matches):
    latest, lineup = [], []
    for key, frames in matches.items():
        f = frames[-1]
        latest.append((key, f["partition"], f["offset"], f["ts_ms"], f["ball"], f["players"], len(f["players"])))
        for team in ("Home", "Away"):
            for i, (player, _, _, _, speed) in enumerate(p for p in f["players"] if p[1] == team):
                speed = speed or 0.0
                lineup.append((key, team, i, player, _jersey(player), min(speed * 10, 100.0), _label(speed, 1) + " m/s"))
    _check(telemetry.latest_frame(spark, folder), latest)
    _check(live.stream_latest_frame(spark, folder), latest)
    _check(telemetry.team_lineup(spark, folder), lineup)


def test_possession_team(spark, folder, matches, passes):
    want = []
    for key, frames in matches.items():
        touches = [(team, f["ts_ms"]) for f in frames for d, _, team in [brute.nearest(f)] if d <= 2.5]
        last = passes[key][-1] if passes.get(key) else {}
        if touches:
            want.append((key, last.get("team"), last.get("ts_ms"), *touches[-1]))
    _check(telemetry.possession_team(spark, folder), want)


def test_pass_counts_and_progress(spark, folder, passes):
    counts, progress = [], []
    for key, own in passes.items():
        pairs, intervals = defaultdict(list), defaultdict(int)
        for p in own:
            pairs[p["from_player"], p["to_player"]].append(p)
            intervals[(p["ts_ms"] // 5000 + 1) * 5000] += 1
        counts += [(key, *pair, ps[-1]["team"], len(ps), ps[0]["ts_ms"], ps[-1]["ts_ms"]) for pair, ps in pairs.items()]
        total = 0
        for end, n in sorted(intervals.items()):
            total += n
            progress.append((key, end, n, total, min(total, 200)))
    _check(telemetry.telemetry_pass_counts(spark, folder), counts)
    _check(telemetry.pass_progress(spark, folder), progress)


def test_graphs_of_the_last_passes(spark, folder, passes):
    vertices, insights = [], []
    for key, own in passes.items():
        players = list(dict.fromkeys(p[side] for p in own[-200:] for side in ("from_player", "to_player")))
        vertices += [(key, player, i) for i, player in enumerate(players)]
        found, influence, edges = _metrics(own[-200:])
        insights.append((key, found, influence, own[-1]["team"], len(players), edges))
    _check(graphs.pass_graph_vertices(spark, folder), vertices)
    _check(graphs.graph_insights(spark, folder), insights)


def test_insight_report(spark, folder):
    messages = {(r.match_key, r.as_of_ms): r.value for r in graphs.encode_insight(spark, folder).collect()}
    rows = graphs.insight_report(spark, folder).collect()
    assert {(r.match_key, r.as_of_ms): r.message for r in rows} == messages
    assert all(r.possession_line == f"Current Possession: {json.loads(r.message)['possessionTeam']}" for r in rows)


def test_leaderboards_and_influential_players(spark, folder, matches, passes):
    by_triangles, by_influence, on_pitch = [], [], []
    for key, own in passes.items():
        found, influence, _ = _metrics(own[-200:])
        board = sorted(found, key=lambda p: (-found[p], p))[:6]
        for i, p in enumerate(board, 1):
            side = "home" if p.startswith("Home") else "away"
            by_triangles.append((key, i, p, _jersey(p), side, found[p], found[p] / max(found[board[0]], 1) * 100))
        board = sorted(influence, key=lambda p: (-round(influence[p], 6), p))[:6]
        for i, p in enumerate(board, 1):
            side, most = "home" if p.startswith("Home") else "away", max(influence[q] for q in board)
            by_influence.append((key, i, p, _jersey(p), side, influence[p], influence[p] / most * 100, i == 1, _label(influence[p], 3)))
        on_pitch += [(key, i, p[0], influence[p[0]]) for i, p in enumerate(matches[key][-1]["players"]) if influence.get(p[0], 0) > 0.12]
    _check(graphs.top_triangles(spark, folder), by_triangles)
    _check(graphs.top_influence(spark, folder), by_influence)
    _check(graphs.influential_players(spark, folder), on_pitch)


def test_archive_window_insight(spark, folder):
    events = defaultdict(list)
    for e in sorted(archive.pass_archive_clean(spark, folder).collect(), key=lambda e: (e.time_ms, e.event_id)):
        events[e.match_id].append(e.asDict())
    want = []
    for key, own in events.items():
        found, influence, edges = _metrics(own[-200:])
        want.append((key, found, influence, own[-1]["team"], len(found), edges))
    _check(archive.archive_window_insight(spark, folder), want)


def test_csv_frames_epoch(spark, folder):
    sheet = {}
    for row in brute.load(folder, "match_sheet"):
        if row["match_id"] not in sheet or row["updated_at"] > sheet[row["match_id"]]["updated_at"]:
            sheet[row["match_id"]] = row
    want = []
    for f in tracking.csv_ingest_frames(spark, folder).select("match_id", "frame_id", "ts_ms").collect():
        kickoff = sheet.get(f.match_id, {}).get("kickoff")
        want.append((*f, kickoff, kickoff and round(kickoff.timestamp() * 1000) + f.ts_ms))
    assert want
    _check(tracking.csv_frames_epoch(spark, folder), want)


def test_stream_decode(spark, folder, good):
    want = [(f["match_key"], f["partition"], f["offset"], f["arrived"], f["ts_ms"], f["ball"], f["players"]) for f in good]
    _check(live.stream_decode(spark, folder), want)


def test_live_windows_and_insights(spark, folder, good):
    found = defaultdict(list)
    for p in brute.live_passes(good):
        found[p["match_key"]].append(p)
    windows, insights = [], {}
    for key, own in found.items():
        windows += [(key, p["partition"], p["offset"], p["ts_ms"], i, p["from_player"], p["to_player"], p["team"]) for i, p in enumerate(own[:-201:-1], 1)]
        insights[key] = (key, *_metrics(own[-200:])[:2], own[-1]["team"])
    _check(live.stream_pass_window(spark, folder), windows)
    published = live.stream_insights(spark, folder)
    _check(published.drop("value"), insights.values())
    for r in published.collect():
        assert json.loads(r.value) == {"type": "graph_metrics", "match_key": r.match_key, "triangles": r.triangles, "influence": r.influence, "possessionTeam": r.possession_team}


def test_dashboard_live_view(spark, folder, good, matches):
    insights = feed_model.latest(feed_model.split(brute.load(folder, "insight_feed"))[0])
    shares = brute.live_share(good)
    rows = live.dashboard_live_view(spark, folder).collect()
    assert {r.match_key for r in rows} == set(matches)
    for r in rows:
        last, insight = matches[r.match_key][-1], insights.get(r.match_key)
        assert (r.ts_ms, r.n_players) == (last["ts_ms"], len(last["players"]))
        assert (r.home_frames, r.away_frames, r.home_pct, r.away_pct) == shares[r.match_key]
        assert [p.player_id for p in r.home_list or []] == [p[0] for p in last["players"] if p[1] == "Home"]
        assert r.possession_team == (insight and insight[6])
        influence = (insight and insight[5]) or {}
        assert [p.player_id for p in r.influence_board or []] == sorted(influence, key=lambda p: (-round(influence[p], 6), p))[:6]
