"""Plain-Python models of the pass-graph metrics, applied literally to one graph at a time."""

from __future__ import annotations

from itertools import combinations

TOL = 0.001
RESET = 0.15


def pagerank(edges: set[tuple[str, str]]) -> dict[str, float]:
    """Tolerance-driven PageRank of one graph, scaled so the ranks sum to the vertex count."""
    verts = sorted({v for e in edges for v in e})
    out = {v: [d for s, d in edges if s == v] for v in verts}
    rank = dict.fromkeys(verts, RESET)
    delta = dict.fromkeys(verts, RESET)
    while True:
        inbox: dict[str, float] = {}
        for v in verts:
            if delta[v] > TOL and out[v]:
                share = delta[v] / len(out[v])
                for d in out[v]:
                    inbox[d] = inbox.get(d, 0.0) + share
        if not inbox:
            break
        for v in verts:
            delta[v] = (1 - RESET) * inbox[v] if v in inbox else 0.0
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


def triangles(edges: set[tuple[str, str]]) -> dict[str, int]:
    """Undirected triangles through each vertex, by checking every triple."""
    verts = sorted({v for e in edges for v in e})
    adj = {frozenset(e) for e in edges if e[0] != e[1]}
    count = dict.fromkeys(verts, 0)
    for a, b, c in combinations(verts, 3):
        if {frozenset((a, b)), frozenset((a, c)), frozenset((b, c))} <= adj:
            for v in (a, b, c):
                count[v] += 1
    return count


def metrics_by_key(rows) -> dict:
    """``{(key, player): (triangles, influence)}`` from ``(key, from_player, to_player)`` rows."""
    graphs: dict = {}
    for k, s, d in rows:
        graphs.setdefault(k, set()).add((s, d))
    out = {}
    for k, edges in graphs.items():
        pr, tri = pagerank(edges), triangles(edges)
        for v in pr:
            out[(k, v)] = (tri[v], pr[v])
    return out
