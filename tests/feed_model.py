"""Plain-Python model of the insight-topic rules, applied one message at a time."""

from __future__ import annotations

import json

METRICS = "graph_metrics"


def _decode(value: bytes | None):
    """``(reason, obj)``: reason is None for an object that parses, else 'empty' or 'not_json'."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    return None, obj


def _int_map(v):
    if not isinstance(v, dict):
        return None
    return {k: x for k, x in v.items()}


def classify(row: dict):
    """One message as ``(kept_row, reject_row)``; exactly one of them is None."""
    key = row["key"].decode("utf-8") if row["key"] is not None else None
    reason, obj = _decode(row["value"])
    if reason is None and obj.get("type") != METRICS:
        reason = "other_type"
    if reason is not None:
        t = obj.get("type") if obj is not None else None
        msg_type = t if reason == "other_type" and isinstance(t, str) else None
        return None, (key, row["partition"], row["offset"], reason, msg_type)
    tri = _int_map(obj.get("triangles"))
    inf = _int_map(obj.get("influence"))
    if inf is not None:
        inf = {k: float(x) for k, x in inf.items()}
    team = obj.get("possessionTeam")
    return (key, row["partition"], row["offset"], row["timestamp"], tri, inf, team), None


def split(rows: list[dict]):
    """``(kept, rejected)`` over distinct (topic, partition, offset) messages."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    kept, rejected = [], []
    for r in seen.values():
        k, j = classify(r)
        (kept if k is not None else rejected).append(k if k is not None else j)
    return kept, rejected


def latest(kept: list[tuple]) -> dict:
    """The kept message with the greatest (published, partition, offset) per match key."""
    best = {}
    for m in kept:
        cur = best.get(m[0])
        if cur is None or (m[3], m[1], m[2]) > (cur[3], cur[1], cur[2]):
            best[m[0]] = m
    return best
