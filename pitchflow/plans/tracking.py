"""Jobs over the wide tracking CSV lines: rosters, data lines, pairing, frames and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.session import read_table, scratch_path, written
from pitchflow.streaming.replay import replay_topic
from pitchflow.sources import match_sheet as ms
from pitchflow.sources import tracking_csv as tc
from pitchflow.tables import KeyedReplaceTable


def lines_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracking_csv")


def header_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's players from its header lines."""
    cells = tc.split_lines(lines_of(spark, base_dir))
    return tc.header_roster(tc.file_headers(cells))


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = tc.split_lines(lines_of(spark, base_dir))
    return tc.classify_lines(cells, tc.file_headers(cells))


def csv_data_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbered data lines of every file with the parsed time."""
    return tc.data_rows(_classified(spark, base_dir)).select(
        "match_id", "team", "line_no", "row_idx", "time_s", "n_cells", "cut"
    )


def csv_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not data lines, with the reason."""
    return tc.bad_lines(_classified(spark, base_dir))


def align_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home and away data lines paired by position."""
    return tc.align_teams(tc.data_rows(_classified(spark, base_dir))).select(
        "match_id", "frame_id", "home_line_no", "away_line_no", "home_time_s", "away_time_s"
    )


def csv_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One position sample per present player and aligned frame, in metres."""
    return tc.positions(tc.aligned_frames(lines_of(spark, base_dir)))


def csv_ball(spark: SparkSession, base_dir: str) -> DataFrame:
    """The home file's ball per aligned frame, imputed to the centre spot when missing."""
    return tc.aligned_frames(lines_of(spark, base_dir)).select("match_id", "frame_id", "ball", "ball_imputed")


def csv_player_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed of every tracking sample from the player's previous sample."""
    s = tc.player_speed(tc.positions(written(tc.aligned_frames(lines_of(spark, base_dir)), "tracking-frames")))
    return s.select("match_id", "frame_id", "slot", "player_id", "speed")


def csv_alignment_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: data lines per file, pairs kept and the largest time gap between partners."""
    rows = tc.data_rows(_classified(spark, base_dir))
    counts = rows.groupBy("match_id").agg(
        F.count_if(F.col("team") == "Home").alias("home_rows"), F.count_if(F.col("team") == "Away").alias("away_rows")
    )
    files = tc.split_lines(lines_of(spark, base_dir)).select("match_id").distinct()
    pairs = tc.align_teams(rows).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.max(F.abs(F.col("home_time_s") - F.col("away_time_s"))).alias("max_gap_s")
    )
    out = files.join(counts, "match_id", "left").join(pairs, "match_id", "left")
    return out.select(
        "match_id",
        F.coalesce("home_rows", F.lit(0)).alias("home_rows"),
        F.coalesce("away_rows", F.lit(0)).alias("away_rows"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"),
        "max_gap_s",
    )


#: Frames of one match that are written by one task, so that files follow the data's size.
FRAMES_PER_FILE = 200_000


def csv_ingest_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every file pair: write the frames partitioned by match and the dropped-line counts.

    Returns the written frames table.
    """
    lines = lines_of(spark, base_dir)
    base = scratch_path(spark, "csv_ingest")
    found = tc.ingest_frames(lines).select("match_id", "frame_id", "ts_ms", "ball", "ball_imputed", "players")
    span = F.floor(F.col("frame_id") / FRAMES_PER_FILE)
    found.repartition("match_id", span).write.partitionBy("match_id").parquet(f"{base}/frames")
    tc.dropped_line_counts(lines).write.parquet(f"{base}/dropped")
    frames = spark.read.schema(found.schema).parquet(f"{base}/frames")
    return frames.select("match_id", "frame_id", "ts_ms", "ball", "ball_imputed", "players")


def merge_match_frames(spark: SparkSession, table_path: str, frames: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Replace, in the frames table at ``table_path``, all rows of ``matches`` (``match_id``).

    Without ``matches``, those that have ``frames`` are meant.

    Frames of a re-ingested match that are no longer produced are deleted; other matches are
    untouched and are not rewritten; merging the same files again leaves the table unchanged.
    """
    cols = ["match_id", "frame_id", "ts_ms", "ball", "ball_imputed", "players"]
    frames = frames.select(*cols)
    table = KeyedReplaceTable(spark, table_path, frames.schema, "match_id")
    table.replace(frames.repartition("match_id", F.floor(F.col("frame_id") / FRAMES_PER_FILE)), matches)
    return table.read().select(*cols)


def csv_frames_merge(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Merge freshly ingested files into a frames table match group by match group, then re-merge one group."""
    lines = lines_of(spark, base_dir)
    frames, matches = tc.ingest_frames(lines), tc.split_lines(lines).select("match_id")
    path = scratch_path(spark, "frames_table")
    group = F.pmod(F.xxhash64("match_id"), F.lit(batches))
    out = None
    for b in [*range(batches), 0]:
        out = merge_match_frames(spark, path, frames.where(group == b), matches.where(group == b))
    return out


#: Frames that are replayed at once, at most about.
REPLAY_FRAMES = 50_000


def csv_replay_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ingested frames as telemetry messages and replay them, in frame order per match.

    The messages are written as a topic folder in slices of a bounded number of frames; a stream
    then takes one slice at a time. Returns the replayed messages.
    """
    base = scratch_path(spark, "csv_replay")
    made = tc.telemetry_messages(tc.ingest_frames(lines_of(spark, base_dir)))
    made.write.parquet(f"{base}/messages")
    messages = spark.read.schema(made.schema).parquet(f"{base}/messages")
    replay_topic(messages, f"{base}/topic", 1 + messages.count() // REPLAY_FRAMES, order=("match_id", "seq"))
    slices = spark.readStream.schema(made.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/topic")
    sink = slices.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
    sink.trigger(availableNow=True).start(f"{base}/replayed").awaitTermination()
    return spark.read.schema(made.schema).parquet(f"{base}/replayed")


def csv_ball_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned frames per match and how many had their ball put on the centre spot."""
    b = tc.aligned_frames(lines_of(spark, base_dir))
    return b.groupBy("match_id").agg(F.count(F.lit(1)).alias("frames"), F.count_if("ball_imputed").alias("imputed")).select(
        "match_id", "frames", "imputed", (F.col("imputed") / F.col("frames")).alias("imputed_share")
    )


def csv_player_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last aligned frame and sample count of every tracked player."""
    p = tc.positions(tc.aligned_frames(lines_of(spark, base_dir)))
    return p.groupBy("match_id", "player_id").agg(
        F.first("team").alias("team"),
        F.min(F.struct("frame_id", "ts_ms")).alias("first"),
        F.max(F.struct("frame_id", "ts_ms")).alias("last"),
        F.count(F.lit(1)).alias("samples"),
    ).select(
        "match_id",
        "player_id",
        "team",
        F.col("first.frame_id").alias("first_frame"),
        F.col("last.frame_id").alias("last_frame"),
        F.col("first.ts_ms").alias("first_ms"),
        F.col("last.ts_ms").alias("last_ms"),
        "samples",
    )


def csv_frames_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested frames placed on the calendar by the match's kick-off."""
    frames = tc.ingest_frames(lines_of(spark, base_dir)).select("match_id", "frame_id", "ts_ms")
    sheet = ms.latest_revision(read_table(spark, base_dir, "match_sheet")).select("match_id", "kickoff")
    out = frames.join(sheet, "match_id", "left")
    return out.select("match_id", "frame_id", "ts_ms", "kickoff", (F.unix_millis("kickoff") + F.col("ts_ms")).alias("epoch_ms"))


# Plain SQL statements of what the tracking-file jobs return, over tables registered under
# their own names; the tests run them on another engine and compare with the Spark jobs.

_TRACKING_CELLS_SQL = r"""
SELECT TRY_CAST(string_split(file_path, '/')[3] AS BIGINT) AS match_id,
       CASE string_split(file_path, '/')[4] WHEN 'home.csv' THEN 'Home' WHEN 'away.csv' THEN 'Away' END AS team,
       line_no, line,
       list_transform(string_split(line, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS cells
FROM tracking_csv
"""

_TRACKING_HEADERS_SQL = f"""
SELECT match_id, team,
       any_value(cells) FILTER (WHERE line_no = 2) AS jerseys,
       any_value(cells) FILTER (WHERE line_no = 3) AS labels
FROM ({_TRACKING_CELLS_SQL}) f
WHERE line_no IN (2, 3) AND team IS NOT NULL AND match_id IS NOT NULL
GROUP BY match_id, team
"""

TRACKING_ROSTER_SQL = f"""
WITH h AS ({_TRACKING_HEADERS_SQL}),
cols AS (SELECT match_id, team, jerseys, labels, unnest(generate_series(4, len(labels))) AS i FROM h)
SELECT match_id, team, CAST(i - 1 AS INTEGER) AS col_idx,
       coalesce(jerseys[i], '') AS jersey, team || '_' || coalesce(jerseys[i], '') AS player_id
FROM cols WHERE contains(labels[i], 'Player')
"""

_TRACKING_BODY_SQL = f"""
SELECT b.match_id, b.team, b.line_no, b.line, TRY_CAST(b.cells[3] AS DOUBLE) AS t,
       len(b.cells) AS n, len(h.labels) AS width
FROM ({_TRACKING_CELLS_SQL}) b LEFT JOIN ({_TRACKING_HEADERS_SQL}) h USING (match_id, team)
WHERE b.line_no > 3 AND b.team IS NOT NULL AND b.match_id IS NOT NULL
"""

TRACKING_DATA_LINES_SQL = f"""
SELECT match_id, team, line_no,
       row_number() OVER (PARTITION BY match_id, team ORDER BY line_no) - 1 AS row_idx,
       t AS time_s, CAST(n AS INTEGER) AS n_cells, n < width AS cut
FROM ({_TRACKING_BODY_SQL}) b
WHERE n >= 3 AND t IS NOT NULL AND isfinite(t)
"""

TRACKING_BAD_LINES_SQL = rf"""
SELECT match_id, team, line_no,
       CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
            WHEN n < 3 THEN 'short'
            ELSE 'bad_time' END AS reason
FROM ({_TRACKING_BODY_SQL}) b
WHERE NOT (n >= 3 AND t IS NOT NULL AND isfinite(t))
"""

TRACKING_PAIRS_SQL = f"""
WITH d AS ({TRACKING_DATA_LINES_SQL})
SELECT h.match_id, h.row_idx AS frame_id, h.line_no AS home_line_no, a.line_no AS away_line_no,
       h.time_s AS home_time_s, a.time_s AS away_time_s
FROM d h JOIN d a ON a.match_id = h.match_id AND a.row_idx = h.row_idx
WHERE h.team = 'Home' AND a.team = 'Away'
"""

TRACKING_DRIFT_SQL = f"""
WITH d AS ({TRACKING_DATA_LINES_SQL}), p AS ({TRACKING_PAIRS_SQL}),
f AS (SELECT DISTINCT match_id FROM ({_TRACKING_CELLS_SQL}) c WHERE match_id IS NOT NULL AND team IS NOT NULL),
n AS (SELECT match_id, count(*) FILTER (WHERE team = 'Home') AS home_rows,
             count(*) FILTER (WHERE team = 'Away') AS away_rows
      FROM d GROUP BY match_id),
g AS (SELECT match_id, count(*) AS pairs, max(abs(home_time_s - away_time_s)) AS max_gap_s FROM p GROUP BY match_id)
SELECT f.match_id, coalesce(n.home_rows, 0) AS home_rows, coalesce(n.away_rows, 0) AS away_rows,
       coalesce(g.pairs, 0) AS pairs, g.max_gap_s
FROM f LEFT JOIN n USING (match_id) LEFT JOIN g USING (match_id)
"""

# The home line's cells of every aligned frame, with the home file's header labels.
_TRACKING_HOME_CELLS_SQL = f"""
SELECT p.match_id, p.frame_id, c.cells, h.labels
FROM ({TRACKING_PAIRS_SQL}) p
JOIN ({_TRACKING_CELLS_SQL}) c ON c.match_id = p.match_id AND c.team = 'Home' AND c.line_no = p.home_line_no
JOIN ({_TRACKING_HEADERS_SQL}) h ON h.match_id = p.match_id AND h.team = 'Home'
"""

TRACKING_BALL_SQL = f"""
WITH b AS (
  SELECT match_id, frame_id,
         TRY_CAST(cells[len(labels) - 1] AS DOUBLE) AS fx, TRY_CAST(cells[len(labels)] AS DOUBLE) AS fy
  FROM ({_TRACKING_HOME_CELLS_SQL}) h
), k AS (SELECT *, coalesce(isfinite(fx) AND isfinite(fy), false) AS ok FROM b)
SELECT match_id, frame_id,
       CASE WHEN ok THEN {{'x': fx * 105, 'y': fy * 68, 'z': 0.0}} ELSE {{'x': 52.5, 'y': 34.0, 'z': 0.0}} END AS ball,
       NOT ok AS ball_imputed
FROM k
"""

TRACKING_BALL_IMPUTATION_SQL = f"""
SELECT match_id, count(*) AS frames, count(*) FILTER (WHERE ball_imputed) AS imputed,
       count(*) FILTER (WHERE ball_imputed) / count(*) AS imputed_share
FROM ({TRACKING_BALL_SQL}) b GROUP BY match_id
"""

TRACKING_POSITIONS_SQL = f"""
WITH p AS ({TRACKING_PAIRS_SQL}), r AS ({TRACKING_ROSTER_SQL}),
s AS (
  SELECT p.match_id, p.frame_id, CAST(round(p.home_time_s * 1000) AS BIGINT) AS ts_ms, r.team, r.col_idx, r.player_id,
         TRY_CAST(c.cells[r.col_idx + 1] AS DOUBLE) AS fx, TRY_CAST(c.cells[r.col_idx + 2] AS DOUBLE) AS fy
  FROM p JOIN r ON r.match_id = p.match_id
  JOIN ({_TRACKING_CELLS_SQL}) c ON c.match_id = p.match_id AND c.team = r.team
   AND c.line_no = CASE r.team WHEN 'Home' THEN p.home_line_no ELSE p.away_line_no END
)
SELECT match_id, frame_id, ts_ms,
       CAST(row_number() OVER (PARTITION BY match_id, frame_id
                               ORDER BY CASE team WHEN 'Home' THEN 0 ELSE 1 END, col_idx) - 1 AS INTEGER) AS slot,
       player_id, team, floor(fx * 105 * 100 + 0.5) / 100 AS x, floor(fy * 68 * 100 + 0.5) / 100 AS y
FROM s WHERE isfinite(fx) AND isfinite(fy)
"""

TRACKING_PRESENCE_SQL = f"""
SELECT match_id, player_id, any_value(team) AS team, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       arg_min(ts_ms, frame_id) AS first_ms, arg_max(ts_ms, frame_id) AS last_ms, count(*) AS samples
FROM ({TRACKING_POSITIONS_SQL}) s GROUP BY match_id, player_id
"""
