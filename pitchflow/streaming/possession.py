"""Live possession engine: late-frame filter, touches, passes, pass window and possession share.

The nearest player of every frame is found by Spark expressions before the state step, so the
per-match state function sees only a handful of scalar columns per frame. State per match is
small and bounded: the last kept frame, the last touch, the latest pass not yet visible to
the possession share, frame counters and the last ``n`` passes. It never times out, like the
reference engine's state.

Each micro-batch emits, per match with frames in it, four kinds of rows in one schema:
``pass`` (new passes), ``window`` (the whole current window), ``share`` (running possession
share) and ``late`` (kept and late frame counts; a message that a later batch reads again is late).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchflow.operators.possession import TOUCH_RADIUS, TRIGGER_MS, nearest_player

WINDOW_PASSES = 200

ENGINE_OUTPUT = (
    "kind string, match_key string, partition int, offset bigint, ts_ms bigint, from_player string, "
    "to_player string, team string, recency int, home_frames bigint, away_frames bigint, kept bigint, "
    "late bigint, max_lag_ms bigint"
)

ENGINE_STATE = (
    "last_ts bigint, last_p int, last_o bigint, touch_id string, touch_team string, has_touch boolean, "
    "credit_team string, has_credit boolean, pend_visible bigint, pend_team string, has_pend boolean, "
    "home bigint, away bigint, kept bigint, late bigint, max_lag bigint, window string"
)


def engine_input(frames: DataFrame, radius: float = TOUCH_RADIUS) -> DataFrame:
    """The columns the state step needs from decoded frames: order keys and the nearest player."""
    ids = ["match_key", "partition", "offset", "arrived", "ts_ms"]
    near = nearest_player(frames, ids)
    return near.select(*ids, "player_id", "team", (F.col("dist") <= F.lit(float(radius))).alias("touch"))


def _same(a, b) -> bool:
    """Equality where None equals None, as the batch jobs compare ids and teams."""
    return (a is None and b is None) or (a is not None and b is not None and a == b)


def kept_mask(ts: np.ndarray, part: np.ndarray, off: np.ndarray, last: tuple | None):
    """Which frames, in arrival order, a live reader keeps, and how late the others are.

    A frame is kept when ``(ts, partition, offset)`` is above that of every frame before it
    (the last kept frame's). Returns ``(kept, lag, last)`` where ``lag`` is the last kept ts
    minus the frame's ts for late frames.
    """
    n = len(ts)
    if last is not None:
        ts = np.concatenate([[last[0]], ts])
        part = np.concatenate([[last[1]], part])
        off = np.concatenate([[last[2]], off])
    order = np.lexsort((off, part, ts))
    sorted_keys = np.stack([ts[order], part[order], off[order]], axis=1)
    new_group = np.ones(len(order), dtype=bool)
    new_group[1:] = np.any(sorted_keys[1:] != sorted_keys[:-1], axis=1)
    dense = np.cumsum(new_group) - 1
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = dense
    ts_of_rank = ts[order][new_group]
    best_before = np.maximum.accumulate(np.concatenate([[-1], rank[:-1]]))
    kept = rank > best_before
    lag = np.where(kept, 0, ts_of_rank[np.maximum(best_before, 0)] - ts)
    top = int(best_before[-1]) if len(rank) else -1
    top = max(top, int(rank[-1])) if len(rank) else top
    i = int(np.flatnonzero(rank == top)[0])
    new_last = (int(ts[i]), int(part[i]), int(off[i]))
    if last is not None:
        kept, lag = kept[1:], lag[1:]
    return kept[:n], lag[:n], new_last


def arrival_order(arrived: np.ndarray, part: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Row numbers in order of arrival, with the first row of each position only."""
    order = np.lexsort((off, part))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(part[order]) != 0) | (np.diff(off[order]) != 0)
    first = order[new]
    return first[np.argsort(arrived[first], kind="stable")]


def _numbers(size: int, at: slice, values, kind: type = np.int64) -> pd.arrays.IntegerArray:
    """A column of ``size`` rows with ``values`` in those of ``at`` and nulls in all others."""
    data, missing = np.zeros(size, dtype=kind), np.ones(size, dtype=bool)
    data[at], missing[at] = values, False
    return pd.arrays.IntegerArray(data, missing)


def _engine(n_window: int, trigger_ms: int):
    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        match_key = key[0]
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if state.exists:
            (last_ts, last_p, last_o, touch_id, touch_team, has_touch, credit_team, has_credit, pend_visible,
             pend_team, has_pend, home, away, kept_n, late_n, max_lag, window_json) = state.get
            last = (last_ts, last_p, last_o)
            window = json.loads(window_json)
        else:
            last, touch_id, touch_team, has_touch = None, None, None, False
            credit_team, has_credit, pend_visible, pend_team, has_pend = None, False, None, None, False
            home = away = kept_n = late_n = 0
            max_lag = None
            window = []

        # There may be thousands of matches in a micro-batch, each with few frames, so arrays are
        # used here: most operations on a data frame take longer than all of these together.
        part, off, ts = (pdf[c].to_numpy(np.int64) for c in ("partition", "offset", "ts_ms"))
        rows = arrival_order(pdf["arrived"].to_numpy(), part, off)
        part, off, ts = part[rows], off[rows], ts[rows]
        kept, lag, last = kept_mask(ts, part, off, last)
        n_late = int((~kept).sum())
        kept_n += int(kept.sum())
        late_n += n_late
        if n_late:
            m = int(lag[~kept].max())
            max_lag = m if max_lag is None else max(max_lag, m)

        # Passes: consecutive touches of kept frames, different player, same team.
        passes = []
        touch = kept & pdf["touch"].to_numpy(bool)[rows]
        players, teams_of = (pdf[c].to_numpy(object)[rows[touch]] for c in ("player_id", "team"))
        for p, o, t, player, team in zip(part[touch].tolist(), off[touch].tolist(), ts[touch].tolist(), players, teams_of, strict=True):
            if has_touch and not _same(touch_id, player) and _same(touch_team, team):
                passes.append((p, o, t, touch_id, player, team))
            touch_id, touch_team, has_touch = player, team, True

        # Possession share: each kept frame takes the team of the latest pass visible by then.
        vis, teams = [], []
        if has_credit:
            vis.append(np.iinfo(np.int64).min)
            teams.append(credit_team)
        if has_pend:
            vis.append(pend_visible)
            teams.append(pend_team)
        for p in passes:
            vis.append((p[2] // trigger_ms + 1) * trigger_ms)
            teams.append(p[5])
        kts = ts[kept]
        if vis and len(kts):
            idx = np.searchsorted(np.asarray(vis, dtype=np.int64), kts, side="right") - 1
            tarr = np.asarray(teams, dtype=object)
            credited = np.where(idx >= 0, tarr[np.maximum(idx, 0)], None)
            home += int(np.count_nonzero(credited == "Home"))
            away += int(np.count_nonzero(credited == "Away"))
        if vis:
            frontier = last[0]
            visible = [i for i, v in enumerate(vis) if v <= frontier]
            if visible:
                credit_team, has_credit = teams[visible[-1]], True
            later = [i for i, v in enumerate(vis) if v > frontier]
            if later:
                pend_visible, pend_team, has_pend = int(vis[later[-1]]), teams[later[-1]], True
            else:
                pend_visible, pend_team, has_pend = None, None, False

        window = (window + [list(p) for p in passes])[-n_window:]
        state.update(
            (last[0], last[1], last[2], touch_id, touch_team, has_touch, credit_team, has_credit, pend_visible,
             pend_team, has_pend, home, away, kept_n, late_n, max_lag, json.dumps(window))
        )

        events = [*passes, *reversed(window)]
        n, size = len(events), len(events) + 2
        every, share, lateness = slice(n), slice(n, n + 1), slice(n + 1, size)
        partition, offset, ts_ms, from_player, to_player, team = zip(*events, strict=True) if events else [()] * 6
        yield pd.DataFrame(
            {
                "kind": ["pass"] * len(passes) + ["window"] * len(window) + ["share", "late"],
                "match_key": [match_key] * size,
                "partition": _numbers(size, every, partition, np.int32),
                "offset": _numbers(size, every, offset),
                "ts_ms": _numbers(size, every, ts_ms),
                "from_player": [*from_player, None, None],
                "to_player": [*to_player, None, None],
                "team": [*team, None, None],
                "recency": _numbers(size, slice(len(passes), n), range(1, len(window) + 1), np.int32),
                "home_frames": _numbers(size, share, home),
                "away_frames": _numbers(size, share, away),
                "kept": _numbers(size, lateness, kept_n),
                "late": _numbers(size, lateness, late_n),
                "max_lag_ms": _numbers(size, lateness if max_lag is not None else slice(0), max_lag or 0),
            }
        )

    return step


def possession_engine(inputs: DataFrame, n: int = WINDOW_PASSES, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Apply the per-match state step to :func:`engine_input` rows of a stream."""
    return inputs.groupBy("match_key").applyInPandasWithState(
        _engine(n, trigger_ms), ENGINE_OUTPUT, ENGINE_STATE, "update", GroupStateTimeout.NoTimeout
    )
