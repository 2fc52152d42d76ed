"""Jobs over the pass graphs of telemetry matches: windows, metrics, insights and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.functions.columns import sorted_map
from pitchflow.operators import graph as G
from pitchflow.operators import reports
from pitchflow.plans.telemetry import frames_of, passes_of
from pitchflow.schemas import FRAME_ORDER

INSIGHT_TYPE = "graph_metrics"
TRIGGER_MS = 5000


def _window(spark: SparkSession, base_dir: str, n: int = G.WINDOW_PASSES) -> DataFrame:
    return G.recent_passes(passes_of(spark, base_dir), n)


def recent_passes(spark: SparkSession, base_dir: str, n: int = G.WINDOW_PASSES) -> DataFrame:
    """The last ``n`` passes of each match, both teams together."""
    return _window(spark, base_dir, n).select(
        "match_key", "partition", "offset", "ts_ms", F.col("recency").cast("int"), "from_player", "to_player", "team"
    )


def pass_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices of each match's windowed pass graph with dense first-appearance ids."""
    return G.graph_vertices(_window(spark, base_dir))


def pass_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct directed edges of each match's windowed pass graph with vertex ids."""
    window = _window(spark, base_dir).checkpoint()
    return G.graph_edges(window, G.graph_vertices(window)).select("match_key", "from_player", "to_player", "src_id", "dst_id")


def window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles and influence of every vertex of each match's windowed graph."""
    edges = _window(spark, base_dir).select("match_key", "from_player", "to_player").distinct()
    return G.graph_metrics(edges)


def window_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undirected triangles through each vertex of each match's windowed graph."""
    return window_metrics(spark, base_dir).select("match_key", "player_id", "triangles")


def window_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tolerance-driven PageRank influence of each vertex of each match's windowed graph."""
    return window_metrics(spark, base_dir).select("match_key", "player_id", "influence")


def graph_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One insight per match from its final window."""
    return G.window_insights(_window(spark, base_dir)).select(
        "match_key", "triangles", "influence", "possession_team", "n_vertices", "n_edges"
    )


def insight_history(spark: SparkSession, base_dir: str, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """The insight each match would show at every trigger boundary that follows a new pass."""
    return G.insights_over_time(passes_of(spark, base_dir), trigger_ms)


def encode_insights(history: DataFrame) -> DataFrame:
    """Serialise insights as the JSON message a dashboard consumes (nulls written, keys sorted)."""
    value = F.to_json(
        F.struct(
            F.lit(INSIGHT_TYPE).alias("type"),
            "match_key",
            "as_of_ms",
            sorted_map("triangles"),
            sorted_map("influence"),
            F.col("possession_team").alias("possessionTeam"),
        ),
        {"ignoreNullFields": "false"},
    )
    return history.select("match_key", "as_of_ms", value.alias("value"), "possession_team")


def encode_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every insight of the history as its JSON message."""
    return encode_insights(insight_history(spark, base_dir)).select("match_key", "as_of_ms", "value")


def insight_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines per insight: the possession team and the message."""
    enc = encode_insights(insight_history(spark, base_dir))
    return enc.select(
        "match_key",
        "as_of_ms",
        F.concat(F.lit("Current Possession: "), F.coalesce("possession_team", F.lit("None"))).alias("possession_line"),
        F.col("value").alias("message"),
    )


def top_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangle leaderboard per match."""
    return reports.top_triangles(window_metrics(spark, base_dir))


def top_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence leaderboard per match."""
    return reports.top_influence(window_metrics(spark, base_dir))


def influential_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players on the pitch in the latest frame whose influence is above the threshold."""
    frames = frames_of(spark, base_dir)
    latest = reports.latest_frame(frames)
    edges = G.recent_passes(passes_of(spark, base_dir)).select("match_key", "from_player", "to_player").distinct()
    return reports.influential_players(latest, G.graph_metrics(edges))


