"""Plain-Python models of the telemetry rules, used to check the Spark jobs row by row.

They read the same Parquet tables with pyarrow and apply each rule literally, one message at
a time, so they are slow but easy to trust.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def distinct_messages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _finite(v) -> bool:
    return _num(v) and math.isfinite(v)


def classify(value: bytes | None):
    """Return (reason, frame) for one telemetry value; frame is None when rejected."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    ts = obj.get("timestamp")
    if not (isinstance(ts, int) and not isinstance(ts, bool)):
        return "bad_timestamp", None
    ball = obj.get("ball")
    if not isinstance(ball, dict) or not _finite(ball.get("x")) or not _finite(ball.get("y")):
        return "bad_ball", None
    players = obj.get("players")
    if not isinstance(players, list):
        return "no_players", None
    kept = [p for p in players if isinstance(p, dict) and _finite(p.get("x")) and _finite(p.get("y"))]
    if not kept:
        return "no_players", None
    z = ball.get("z")
    frame = {
        "ts_ms": ts,
        "ball": (float(ball["x"]), float(ball["y"]), float(z) if _num(z) else None),
        "players": [
            (p.get("id"), p.get("team"), float(p["x"]), float(p["y"]), float(p["vel"]) if _num(p.get("vel")) else None)
            for p in kept
        ],
    }
    return None, frame


def decode(rows: list[dict]):
    """Accepted frames and rejects, as in the telemetry decoder."""
    frames, rejects = [], []
    for r in distinct_messages(rows):
        key = r["key"].decode("utf-8") if r["key"] is not None else None
        reason, frame = classify(r["value"])
        if reason:
            rejects.append({"match_key": key, "partition": r["partition"], "offset": r["offset"], "reason": reason})
        else:
            frame.update(match_key=key, partition=r["partition"], offset=r["offset"], arrived=r["timestamp"], value=r["value"])
            frames.append(frame)
    return frames, rejects


def nearest(frame):
    bx, by, _ = frame["ball"]
    best = None
    for i, (pid, team, x, y, _v) in enumerate(frame["players"]):
        d = math.sqrt((x - bx) * (x - bx) + (y - by) * (y - by))
        if best is None or d < best[0]:
            best = (d, pid, team)
    return best


def by_match(frames, order=("ts_ms", "partition", "offset")):
    groups = defaultdict(list)
    for f in frames:
        groups[f["match_key"]].append(f)
    for k in groups:
        groups[k].sort(key=lambda f: tuple(f[c] for c in order))
    return groups


def passes(frames, radius=2.5):
    out = []
    for key, fs in by_match(frames).items():
        prev = None
        for f in fs:
            d, pid, team = nearest(f)
            if d > radius:
                continue
            if prev is not None and prev[0] != pid and prev[1] == team:
                out.append({"match_key": key, "partition": f["partition"], "offset": f["offset"], "ts_ms": f["ts_ms"],
                            "from_player": prev[0], "to_player": pid, "team": team})
            prev = (pid, team)
    return out


def pagerank(edges, tol=0.001, reset=0.15):
    """Tolerance-driven PageRank on a list of (src, dst) pairs; ranks scaled to sum to |V|."""
    verts = sorted({v for e in edges for v in e})
    out_deg = defaultdict(int)
    for s, _d in edges:
        out_deg[s] += 1
    rank = {v: reset for v in verts}
    delta = {v: reset for v in verts}
    while True:
        msgs = defaultdict(float)
        sent = False
        for s, d in edges:
            if delta[s] > tol:
                msgs[d] += delta[s] / out_deg[s]
                sent = True
        if not sent:
            break
        for v in verts:
            if v in msgs:
                delta[v] = (1 - reset) * msgs[v]
                rank[v] += delta[v]
            else:
                delta[v] = 0.0
    total = sum(rank.values())
    return {v: rank[v] * len(verts) / total for v in verts}


def triangles(edges):
    adj = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    verts = {v for e in edges for v in e}
    out = {}
    for a in verts:
        nb = sorted(adj[a])
        out[a] = sum(1 for i in range(len(nb)) for j in range(i + 1, len(nb)) if nb[j] in adj[nb[i]])
    return out


def live_kept(frames):
    """Per match in arrival order, the frames a live reader keeps and the late ones."""
    kept, late = defaultdict(list), defaultdict(list)
    for key, fs in by_match(frames, ("arrived", "partition", "offset")).items():
        last = None
        for f in fs:
            k = (f["ts_ms"], f["partition"], f["offset"])
            if last is None or k > last:
                kept[key].append(f)
                last = k
            else:
                late[key].append((f, last[0] - f["ts_ms"]))
    return kept, late


def live_passes(frames, radius=2.5):
    kept, _ = live_kept(frames)
    return passes([f for fs in kept.values() for f in fs], radius)


def live_share(frames, trigger_ms=5000):
    """Kept frames credited by the team of the latest pass visible at their time."""
    kept, _ = live_kept(frames)
    ps = defaultdict(list)
    for p in live_passes(frames):
        ps[p["match_key"]].append(p)
    out = {}
    for key, fs in kept.items():
        home = away = 0
        for f in fs:
            team = None
            for p in ps[key]:
                if (p["ts_ms"] // trigger_ms + 1) * trigger_ms <= f["ts_ms"]:
                    team = p["team"]
            home += team == "Home"
            away += team == "Away"
        pct = math.floor(home / max(home + away, 1) * 100 + 0.5)
        out[key] = (home, away, pct, 100 - pct)
    return out


def live_speeds(frames, cap=12.0):
    kept, _ = live_kept(frames)
    out = {}
    for key, fs in kept.items():
        seen = {}
        for f in fs:
            now = {}
            for slot, (pid, _team, x, y, _v) in enumerate(f["players"]):
                prev = seen.get(pid)
                v = 0.0
                if prev is not None:
                    dt = f["ts_ms"] - prev[2]
                    if dt > 0:
                        v = math.sqrt((x - prev[0]) ** 2 + (y - prev[1]) ** 2) / (dt / 1000.0)
                out[(f["partition"], f["offset"], slot)] = math.floor(min(v, cap) * 100 + 0.5) / 100
                now[pid] = (x, y, f["ts_ms"])
            seen |= now
    return out
