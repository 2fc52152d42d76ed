"""Live jobs run over recorded topics: replay a topic table, stream it, read back the sinks.

Each job replays its topic table into a folder of arrival-ordered files under the shared
folder, runs the streaming job over it in bounded micro-batches (some files per batch) until the
recording is used up, and returns the job's final table. The same ``start_*`` functions run
against Kafka with a 5 second trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.operators import possession, reports
from pitchflow.operators.sequence import null_safe_join
from pitchflow.plans.telemetry import telemetry_passes
from pitchflow.session import read_table, scratch_path, written
from pitchflow.sources import tracking_csv as tc
from pitchflow.sources.insights import latest_published
from pitchflow.sources.tracking_files import read_tracking_files
from pitchflow.streaming import pipeline as P
from pitchflow.streaming.replay import replay_topic
from pitchflow.streaming.sinks import BATCH, read_latest
from pitchflow.streaming.sources import BATCH_FILES, FILE_MESSAGES, read_topic_files
from pitchflow.streaming.topics import FolderTopic
from pitchflow.tables import KeyedReplaceTable

#: A recording is replayed in at least so many micro-batches.
REPLAY_BATCHES = 4


def replayed_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Stream a topic table as a replay; longer recordings have larger micro-batches, up to a bound, then more."""
    path = scratch_path(spark, f"{table}-replay")
    records = read_table(spark, base_dir, table)
    files = max(REPLAY_BATCHES, -(-records.count() // FILE_MESSAGES))
    replay_topic(records, path, files)
    return read_topic_files(spark, path, max_files_per_trigger=min(BATCH_FILES, files // REPLAY_BATCHES))


def _run_all(spark: SparkSession, jobs: dict[str, tuple]) -> list[str]:
    """Run named jobs, each a stream and its ``start_*`` function, side by side; returns their output folders.

    If one fails, the others are stopped.
    """
    outs, queries = [scratch_path(spark, name) for name in jobs], []
    try:
        for out, (stream, start) in zip(outs, jobs.values(), strict=True):
            queries.append(start(stream, f"{out}/data", f"{out}/checkpoint", available_now=True))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return [f"{out}/data" for out in outs]


def _run(spark: SparkSession, name: str, table: str, start, base_dir: str) -> str:
    return _run_all(spark, {name: (replayed_stream(spark, base_dir, table), start)})[0]


def stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted frames of the telemetry stream; rejects go to a quarantine table beside them."""
    out = _run(spark, "stream_decode", "telemetry", P.start_decode, base_dir)
    return spark.read.parquet(f"{out}/frames").drop(BATCH)


def stream_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passes detected live with per-match possession state."""
    out = _run(spark, "stream_passes", "telemetry", lambda *a, **k: P.start_possession(*a, insights=False, **k), base_dir)
    return spark.read.parquet(f"{out}/passes").drop(BATCH)


def stream_pass_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each match's window of its last 200 passes at the end of the stream."""
    out = _run(spark, "stream_pass_window", "telemetry", lambda *a, **k: P.start_possession(*a, insights=False, **k), base_dir)
    return read_latest(spark, f"{out}/windows", ["match_key"]).select(*P.WINDOW_COLS)


def stream_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last live insight each match published."""
    out = _run(spark, "stream_insights", "telemetry", P.start_possession, base_dir)
    return read_latest(spark, f"{out}/insights", ["match_key"]).select(
        "match_key", "triangles", "influence", "possession_team", "value"
    )


def stream_possession_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running possession share per match at the end of the stream."""
    out = _run(spark, "stream_possession_share", "telemetry", lambda *a, **k: P.start_possession(*a, insights=False, **k), base_dir)
    share = read_latest(spark, f"{out}/share", ["match_key"])
    return share.select("match_key", "home_frames", "away_frames", *possession.share_columns())


def stream_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live recomputed speed of every kept player sample."""
    out = _run(spark, "stream_speed", "telemetry", P.start_speed, base_dir)
    return spark.read.parquet(out).drop(BATCH)


def stream_latest_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live latest frame per match."""
    out = _run(spark, "stream_latest_frame", "telemetry", P.start_latest_frame, base_dir)
    return read_latest(spark, out, ["match_key"]).select(
        "match_key", "partition", "offset", "ts_ms", "ball", "players", "n_players"
    )


def stream_insight_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live latest published graph-metrics insight per match."""
    out = _run(spark, "stream_insight_feed", "insight_feed", P.start_insight_feed, base_dir)
    return read_latest(spark, out, ["match_key"]).select(
        "match_key", "partition", "offset", "published", "triangles", "influence", "possession_team"
    )


def live_view(latest: DataFrame, insight: DataFrame, share: DataFrame) -> DataFrame:
    """One dashboard row per match from its latest frame, latest insight and possession share.

    Team lists come from the latest frame; both leaderboards from the latest insight's maps, as
    the dashboard draws them; every list is bounded by a frame's players or the board size.
    """
    lineup = reports.team_lineup(latest)
    entry = F.struct("pos", "player_id", "jersey", "speed_pct", "speed_label")
    lists = lineup.groupBy("match_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("team") == "Home", entry))).alias("home_list"),
        F.array_sort(F.collect_list(F.when(F.col("team") == "Away", entry))).alias("away_list"),
    )
    metrics = insight.select(
        "match_key", F.explode("influence").alias("player_id", "influence"), "triangles"
    ).select("match_key", "player_id", "influence", F.coalesce(F.try_element_at("triangles", F.col("player_id")), F.lit(0)).alias("triangles"))
    tri = reports.top_triangles(metrics).groupBy("match_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "player_id", "jersey", "side", "triangles", "pct"))).alias("triangle_board")
    )
    inf = reports.top_influence(metrics).groupBy("match_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "player_id", "jersey", "side", "influence", "pct", "top_playmaker", "label"))).alias(
            "influence_board"
        )
    )
    view = latest.select("match_key", "ts_ms", "n_players")
    view = null_safe_join(view, insight.select("match_key", F.col("published").alias("insight_published"), "possession_team"), ["match_key"], "left")
    view = null_safe_join(view, share.select("match_key", "home_frames", "away_frames", *possession.share_columns()), ["match_key"], "left")
    view = null_safe_join(view, lists, ["match_key"], "left")
    view = null_safe_join(view, tri, ["match_key"], "left")
    return null_safe_join(view, inf, ["match_key"], "left")


def dashboard_live_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live dashboard's view per match after both topics have been streamed.

    The telemetry is replayed once, for the latest frames and for the possession engine.
    """
    telemetry = replayed_stream(spark, base_dir, "telemetry")
    frames_out, feed_out, engine_out = _run_all(
        spark,
        {
            "live_view_frames": (telemetry, P.start_latest_frame),
            "live_view_feed": (replayed_stream(spark, base_dir, "insight_feed"), P.start_insight_feed),
            "live_view_engine": (telemetry, lambda *a, **k: P.start_possession(*a, insights=False, **k)),
        },
    )
    latest = read_latest(spark, frames_out, ["match_key"])
    insight = read_latest(spark, feed_out, ["match_key"])
    share = read_latest(spark, f"{engine_out}/share", ["match_key"])
    return live_view(latest, insight, share)


def tracking_files_to_insights(spark: SparkSession, path: str) -> DataFrame:
    """From the tracking files below ``path`` to the last insight of each match, through both topics.

    The files' frames are published to a telemetry topic and replayed to the live engine, which
    publishes its insights to another topic. A match without a pass has no row.
    """
    base = scratch_path(spark, "files-to-insights")
    telemetry, insights = FolderTopic("player_telemetry", f"{base}/telemetry"), FolderTopic("tactical_insights", f"{base}/insights")
    frames = tc.ingest_frames(read_tracking_files(spark, path))
    telemetry.publish(written(tc.telemetry_messages(frames), "frame-messages"))
    P.start_insights(telemetry.stream(spark), insights, f"{base}/engine", available_now=True).awaitTermination()
    found = latest_published(insights.records(spark))
    return found.select(F.col("match_key").cast("bigint").alias("match_id"), "n_passes", "triangles", "influence", "possession_team")


#: What names a pass: the message of the frame in which it was received.
PASS_KEY = ["partition", "offset"]


def pass_corrections(recorded: DataFrame, archive: DataFrame) -> DataFrame:
    """What to do with each pass of ``recorded`` so that it has the passes of ``archive``.

    ``action`` is ``keep``, ``update`` (another passer), ``insert`` or ``delete``; the passers on both
    sides are in ``live_from`` and ``archive_from``.
    """
    rest = ["match_key", "ts_ms", "to_player", "team"]
    sides = [
        passes.select(*PASS_KEY, F.struct(*rest, "from_player").alias(name)) for passes, name in ((recorded, "live"), (archive, "archive"))
    ]
    both = sides[0].join(sides[1], PASS_KEY, "full")
    action = (
        F.when(F.col("live").isNull(), "insert")
        .when(F.col("archive").isNull(), "delete")
        .when(F.col("live").eqNullSafe(F.col("archive")), "keep")
        .otherwise("update")
    )
    row = F.coalesce("archive", "live")
    return both.select(
        row["match_key"].alias("match_key"),
        *PASS_KEY,
        *[row[c].alias(c) for c in rest[1:]],
        F.col("live.from_player").alias("live_from"),
        F.col("archive.from_player").alias("archive_from"),
        action.alias("action"),
    )


def correct_passes(table: KeyedReplaceTable, archive: DataFrame) -> DataFrame:
    """Correct a table of recorded passes until it has those of ``archive``; returns what was done."""
    todo = written(pass_corrections(table.read(), archive), "corrections")
    table.correct(todo.where("action != 'keep'").withColumn("from_player", F.col("archive_from")), PASS_KEY)
    return todo


def live_pass_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record the passes live, then correct them by those of the full archive, late frames included."""
    recorded = stream_passes(spark, base_dir)
    table = KeyedReplaceTable(spark, scratch_path(spark, "recorded-passes"), recorded.schema, "match_key")
    table.replace(recorded)
    return correct_passes(table, telemetry_passes(spark, base_dir))
