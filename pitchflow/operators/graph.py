"""Pass graphs: windows of passes, vertices, edges, triangle counts and PageRank influence.

A graph is identified by a list of key columns (a match, or a match and an as-of time), so
one call computes the graphs of every match or of every window at once. Edges are the
distinct directed passer-receiver pairs; repeated passes add no weight. Both teams share one
graph.

Graphs of a bounded size (every pass window, every match squad) are solved one graph per
task with ``applyInPandas``: one shuffle by graph key and a short numpy loop. A graph with
more edges than ``local_limit`` is solved with joins instead, so no task ever has to hold
an oversized graph.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchflow.operators.sequence import null_safe_join, with_running_sum
from pitchflow.session import scratch_path
from pitchflow.schemas import FRAME_ORDER

WINDOW_PASSES = 200
TOLERANCE = 0.001
RESET = 0.15
LOCAL_LIMIT = 20_000
DENSE_VERTICES = 1_500
#: Passes of one match that a task slides over.
SPAN = 5_000


def recent_passes(
    passes: DataFrame, n: int = WINDOW_PASSES, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER
) -> DataFrame:
    """The last ``n`` passes of each graph key, both teams together; ``recency`` 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return passes.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def graph_vertices(window: DataFrame, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER) -> DataFrame:
    """Distinct passers and receivers with dense 0-based ids by first appearance (passer first)."""
    ends = window.select(
        *keys,
        *order,
        F.inline(
            F.array(
                F.struct(F.col("from_player").alias("player_id"), F.lit(0).alias("end")),
                F.struct(F.col("to_player").alias("player_id"), F.lit(1).alias("end")),
            )
        ),
    )
    first = ends.groupBy(*keys, "player_id").agg(F.min(F.struct(*order, "end")).alias("first"))
    w = Window.partitionBy(*keys).orderBy("first")
    return first.select(*keys, "player_id", (F.row_number().over(w) - 1).cast("bigint").alias("vertex_id"))


def graph_edges(window: DataFrame, vertices: DataFrame, keys: Sequence[str] = ("match_key",)) -> DataFrame:
    """Distinct directed (passer, receiver) pairs with both ends' vertex ids."""
    pairs = window.select(*keys, "from_player", "to_player").distinct()
    src = vertices.select(*keys, F.col("player_id").alias("from_player"), F.col("vertex_id").alias("src_id"))
    dst = vertices.select(*keys, F.col("player_id").alias("to_player"), F.col("vertex_id").alias("dst_id"))
    out = null_safe_join(pairs, src, [*keys, "from_player"], "inner")
    return null_safe_join(out, dst, [*keys, "to_player"], "inner")


# ---------------------------------------------------------------------------------------------
# Per-graph solver for bounded graphs


def _solve_graph(src: np.ndarray, dst: np.ndarray, n: int, tol: float, reset: float):
    """Triangles through each vertex (undirected) and tolerance-driven PageRank for one graph.

    Every vertex starts with rank = delta = reset. Each round, a vertex whose delta exceeds
    ``tol`` sends delta / out_degree along its out-edges; a receiver sets delta to
    (1 - reset) * the sum and adds it to its rank; every other vertex's delta becomes 0. The
    loop stops when nothing is sent, and ranks are scaled to sum to the vertex count.
    """
    out_deg = np.bincount(src, minlength=n).astype(float)
    rank = np.full(n, reset)
    delta = np.full(n, reset)
    while True:
        active = delta[src] > tol
        if not active.any():
            break
        s, d = src[active], dst[active]
        msg = np.bincount(d, weights=delta[s] / out_deg[s], minlength=n)
        got = np.zeros(n, dtype=bool)
        got[d] = True
        delta = np.where(got, (1.0 - reset) * msg, 0.0)
        rank = rank + delta
    influence = rank * (n / rank.sum())

    triangles = _local_triangles(src, dst, n)
    return triangles, influence


def _local_triangles(src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """Triangles through each vertex of an undirected simple graph given by directed pairs."""
    if n <= DENSE_VERTICES:
        adj = np.zeros((n, n))
        adj[src, dst] = 1.0
        adj = np.maximum(adj, adj.T)
        np.fill_diagonal(adj, 0.0)
        return np.rint(((adj @ adj) * adj).sum(axis=1) / 2).astype(np.int64)
    nbrs = [set() for _ in range(n)]
    for u, v in zip(src.tolist(), dst.tolist()):
        if u != v:
            nbrs[u].add(v)
            nbrs[v].add(u)
    tri = np.zeros(n, dtype=np.int64)
    for u in range(n):
        for v in nbrs[u]:
            if v > u:
                common = len(nbrs[u] & nbrs[v])
                tri[u] += common
                tri[v] += common
    return tri // 2


def _local_metrics(edges: DataFrame, keys: Sequence[str], tol: float, reset: float) -> DataFrame:
    key_fields = [edges.schema[k] for k in keys]
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("player_id", T.StringType()),
            T.StructField("triangles", T.LongType()),
            T.StructField("influence", T.DoubleType()),
        ]
    )
    key_names = list(keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        codes, names = pd.factorize(pd.concat([pdf["from_player"], pdf["to_player"]], ignore_index=True), use_na_sentinel=False)
        names = [None if pd.isna(n) else n for n in names]  # players without an id count as one player
        m = len(pdf)
        tri, inf = _solve_graph(codes[:m], codes[m:], len(names), tol, reset)
        out = pd.DataFrame({"player_id": np.asarray(names, dtype=object), "triangles": tri, "influence": inf})
        for k in key_names:
            out.insert(len(out.columns) - 3, k, pdf[k].iloc[0])
        return out[[*key_names, "player_id", "triangles", "influence"]]

    return edges.select(*keys, "from_player", "to_player").groupBy(*keys).applyInPandas(solve, schema)


# ---------------------------------------------------------------------------------------------
# Join-based solver for graphs of any size


def triangle_count(vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = ("match_key",)) -> DataFrame:
    """Triangles through each vertex, ignoring direction; vertices in none get 0.

    Each undirected triangle u < v < w is found once from its wedge at u, then credited to its
    three corners.
    """
    # As structs, missing ids compare like any other.
    ends = F.struct(F.col("from_player").alias("id")), F.struct(F.col("to_player").alias("id"))
    und = edges.select(*keys, F.least(*ends).alias("u"), F.greatest(*ends).alias("v")).where(F.col("u") != F.col("v")).distinct()
    e1 = und
    e2 = und.select(*keys, F.col("u"), F.col("v").alias("w"))
    wedges = null_safe_join(e1, e2, [*keys, "u"], "inner").where(F.col("v") < F.col("w"))
    closing = und.select(*keys, F.col("u").alias("v"), F.col("v").alias("w"), F.lit(True).alias("closed"))
    tris = null_safe_join(wedges, closing, [*keys, "v", "w"], "inner")
    corners = tris.select(*keys, F.explode(F.array("u", "v", "w")).alias("corner")).select(*keys, F.col("corner.id").alias("player_id"))
    counts = corners.groupBy(*keys, "player_id").agg(F.count(F.lit(1)).alias("triangles"))
    out = null_safe_join(vertices.select(*keys, "player_id"), counts, [*keys, "player_id"], "left")
    return out.select(*keys, "player_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def pagerank_iterative(
    vertices: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = ("match_key",),
    tol: float = TOLERANCE,
    reset: float = RESET,
) -> DataFrame:
    """The same PageRank recurrence as a loop of joins, for graphs too big for one task.

    Each round's ranks are written as a table under the shared checkpoint folder and read
    back, so the plan stays one round deep (and so do its size estimates), and a lost
    executor never replays earlier rounds.
    """
    ks = list(keys)
    spark = edges.sparkSession
    base = scratch_path(spark, "pagerank")
    out_deg = edges.groupBy(*ks, F.col("from_player").alias("player_id")).agg(F.count(F.lit(1)).alias("deg"))
    links = null_safe_join(edges.select(*ks, F.col("from_player").alias("player_id"), "to_player"), out_deg, [*ks, "player_id"])
    links.write.parquet(f"{base}/links")
    links = spark.read.parquet(f"{base}/links")
    vertices.select(*ks, "player_id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")).write.parquet(f"{base}/r0")
    ranks = spark.read.parquet(f"{base}/r0")
    rounds = 0
    while True:
        senders = ranks.where(F.col("delta") > tol).select(*ks, "player_id", "delta")
        if senders.isEmpty():
            break
        msgs = (
            null_safe_join(links, senders, [*ks, "player_id"])
            .groupBy(*ks, F.col("to_player").alias("player_id"))
            .agg(F.sum(F.col("delta") / F.col("deg")).alias("m"))
        )
        joined = null_safe_join(ranks.select(*ks, "player_id", "rank"), msgs, [*ks, "player_id"], "left")
        new_delta = F.coalesce(F.col("m") * (1.0 - reset), F.lit(0.0))
        rounds += 1
        joined.select(*ks, "player_id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta")).write.parquet(
            f"{base}/r{rounds}"
        )
        ranks = spark.read.parquet(f"{base}/r{rounds}")
    totals = ranks.groupBy(*ks).agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n"))
    scaled = null_safe_join(ranks, totals, ks)
    return scaled.select(*ks, "player_id", (F.col("rank") * (F.col("n") / F.col("total"))).alias("influence"))


def graph_metrics(
    edges: DataFrame,
    keys: Sequence[str] = ("match_key",),
    tol: float = TOLERANCE,
    reset: float = RESET,
    local_limit: int = LOCAL_LIMIT,
    materialize: bool = True,
) -> DataFrame:
    """Triangles and influence for every vertex of every graph: ``keys, player_id, triangles, influence``.

    ``edges`` holds distinct directed pairs ``from_player, to_player`` per graph key. The edge
    list is checkpointed first (it is small next to its inputs), then its largest graph is
    measured: graphs with at most ``local_limit`` edges are solved per task, larger ones with
    joins.
    """
    ks = list(keys)
    edges = edges.select(*ks, "from_player", "to_player")
    if materialize:
        edges = edges.checkpoint()
    largest = edges.groupBy(*ks).count().agg(F.max("count")).first()[0]
    if largest is None or largest <= local_limit:
        return _local_metrics(edges, ks, tol, reset)
    sizes = edges.groupBy(*ks).agg(F.count(F.lit(1)).alias("_n_edges"))
    sized = null_safe_join(edges, sizes, ks)
    small = sized.where(F.col("_n_edges") <= local_limit).drop("_n_edges")
    big = sized.where(F.col("_n_edges") > local_limit).drop("_n_edges")
    verts = big.select(*ks, F.explode(F.array("from_player", "to_player")).alias("player_id")).distinct()
    tri = triangle_count(verts, big, ks)
    inf = pagerank_iterative(verts, big, ks, tol, reset)
    return _local_metrics(small, ks, tol, reset).unionByName(null_safe_join(tri, inf, [*ks, "player_id"]))


def window_insights(window: DataFrame, keys: Sequence[str] = ("match_key",), order: Sequence[str] = FRAME_ORDER) -> DataFrame:
    """One insight per graph key from its pass window.

    ``triangles`` and ``influence`` are maps keyed by player id (keys in ascending order),
    ``possession_team`` the team of the window's last pass, plus vertex, edge and pass counts. Players
    without an id count as one vertex, which the maps leave out.
    """
    ks = list(keys)
    window = window.select(*ks, *order, "from_player", "to_player", "team").checkpoint()
    edges = window.select(*ks, "from_player", "to_player").distinct()

    def by_player(metric: str) -> Column:
        named = F.when(F.col("player_id").isNotNull(), F.struct("player_id", metric))
        return F.map_from_entries(F.array_sort(F.collect_list(named))).alias(metric)

    # A window's passes bound its graph, so each one fits a task.
    maps = _local_metrics(edges, ks, TOLERANCE, RESET).groupBy(*ks).agg(
        by_player("triangles"),
        by_player("influence"),
        F.count(F.lit(1)).alias("n_vertices"),
    )
    o = F.struct(*[F.col(c) for c in order])
    summary = window.groupBy(*ks).agg(
        F.max_by("team", o).alias("possession_team"), F.count(F.lit(1)).alias("n_passes")
    )
    n_edges = edges.groupBy(*ks).agg(F.count(F.lit(1)).alias("n_edges"))
    # Merged, as the live engine does this for each micro-batch, and broadcasts go through the driver.
    return null_safe_join(null_safe_join(maps, summary.hint("merge"), ks), n_edges.hint("merge"), ks)


def _slide(n: int, keys: Sequence[str], time: str, trigger_ms: int):
    """Solve the graph of a task's window at the end of every interval, passing over its passes once."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pass_no", ignore_index=True)
        codes, names = pd.factorize(pd.concat([rows["from_player"], rows["to_player"]]), use_na_sentinel=False)
        names = [None if pd.isna(name) else name for name in names]
        pairs, edge = np.unique(codes[: len(rows)] * len(names) + codes[len(rows) :], return_inverse=True)
        ends = (rows[time].to_numpy(np.int64) // trigger_ms + 1) * trigger_ms
        last = np.append(ends[1:] != ends[:-1], True)
        first_no, times = int(rows["pass_no"].iloc[0]), np.zeros(len(pairs), np.int64)
        start, found = 0, []
        for i, own in enumerate(rows["own"].tolist()):
            times[edge[i]] += 1
            if i - start == n:
                times[edge[start]] -= 1
                start += 1
            if not own or not last[i]:
                continue
            used = pairs[times > 0]
            players, at = np.unique(np.concatenate([used // len(names), used % len(names)]), return_inverse=True)
            triangles, influence = _solve_graph(at[: len(used)], at[len(used) :], len(players), TOLERANCE, RESET)
            named = sorted((names[p], t, r) for p, t, r in zip(players.tolist(), triangles.tolist(), influence.tolist()) if names[p] is not None)
            maps = {name: t for name, t, _ in named}, {name: r for name, _, r in named}
            found.append((int(ends[i]), min(n, first_no + i), *maps, rows["team"].iat[i]))
        out = pd.DataFrame(found, columns=["as_of_ms", "n_passes", "triangles", "influence", "possession_team"])
        for place, key in enumerate(keys):
            out.insert(place, key, rows[key].iat[0])
        return out

    return run


def insights_over_time(
    passes: DataFrame,
    trigger_ms: int = 5000,
    n: int = WINDOW_PASSES,
    keys: Sequence[str] = ("match_key",),
    order: Sequence[str] = FRAME_ORDER,
    slice_ms: int = 60_000,
    span: int = SPAN,
) -> DataFrame:
    """The insight each match shows at every trigger boundary that follows a new pass.

    It covers the last ``n`` passes before the boundary ``as_of_ms``; ``order`` starts with the time in
    ms. Each task slides over ``span`` passes of a match, which are at least ``n``, and those before them
    that its first windows need. So a long match is spread over many tasks and no window is stored.
    """
    ks, time = list(keys), order[0]
    numbered = with_running_sum(passes, ks, list(order), F.lit(1), F.floor(F.col(time) / slice_ms), "pass_no")
    part, place = F.floor((F.col("pass_no") - 1) / span), (F.col("pass_no") - 1) % span
    # The next part needs the end of this one, and the one before needs to see when its last interval ends.
    after = F.when(place > span - n, part + 1)
    before = F.when((place == 0) & (part > 0), part - 1)
    dealt = numbered.select(
        *ks, time, "from_player", "to_player", "team", "pass_no", part.alias("home"), F.explode(F.array_compact(F.array(part, after, before))).alias("part")
    ).withColumn("own", F.col("home") == F.col("part"))
    maps = "as_of_ms long, n_passes long, triangles map<string, long>, influence map<string, double>, possession_team string"
    schema = T.StructType([*[passes.schema[k] for k in ks], *T.StructType.fromDDL(maps)])
    return dealt.drop("home").groupBy(*ks, "part").applyInPandas(_slide(n, ks, time, trigger_ms), schema)
