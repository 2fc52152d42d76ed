"""Wide tracking CSV files to frames: rosters from three header lines, data lines, pairing,
unpivoted positions in metres, speeds and the ball.

Input is one row per physical line: ``file_path`` (``tracking/<season>/<match_id>/home.csv``
or ``away.csv``), ``line_no`` (1-based) and ``line``. Every step is a DataFrame transform
over all files at once; no file is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchflow.functions import cap_speed, distance, player_key, round2
from pitchflow.operators.sequence import with_previous, with_running_sum
from pitchflow.session import written

PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0
CENTRE_SPOT = (52.5, 34.0, 0.0)
HEADER_LINES = 3
SPEED_CAP = 12.0
LINE_SLICE = 10_000
FRAME_SLICE = 1_500

_TEAM_OF_FILE = {"home.csv": "Home", "away.csv": "Away"}


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finite_number(c: Column) -> Column:
    v = c.try_cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), v)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``match_id``, ``team`` (from the file name) and ``cells`` (trimmed)."""
    parts = F.split(F.col("file_path"), "/")
    name = F.get(parts, 3)
    team = F.when(name == "home.csv", F.lit("Home")).when(name == "away.csv", F.lit("Away"))
    return lines.select(
        "file_path",
        F.get(parts, 2).try_cast("bigint").alias("match_id"),
        team.alias("team"),
        "line_no",
        "line",
        F.transform(F.split(F.col("line"), ","), _strip).alias("cells"),
    ).where(F.col("team").isNotNull() & F.col("match_id").isNotNull())


def file_headers(cells: DataFrame) -> DataFrame:
    """One row per file: the jersey line (2) and label line (3) cells and the label line width."""
    h = cells.where(F.col("line_no").isin(2, 3)).groupBy("match_id", "team").agg(
        F.max(F.when(F.col("line_no") == 2, F.col("cells"))).alias("jerseys"),
        F.max(F.when(F.col("line_no") == 3, F.col("cells"))).alias("labels"),
    )
    return h.withColumn("width", F.size("labels"))


def header_roster(headers: DataFrame) -> DataFrame:
    """Each file's players: an x column per label cell (index 3 on) containing ``Player``."""
    cols = headers.select("match_id", "team", "jerseys", F.posexplode("labels").alias("col_idx", "label"))
    cols = cols.where((F.col("col_idx") >= 3) & F.col("label").contains("Player"))
    jersey = F.coalesce(F.get(F.col("jerseys"), F.col("col_idx")), F.lit(""))
    return cols.select(
        "match_id",
        "team",
        F.col("col_idx").cast("int").alias("col_idx"),
        jersey.alias("jersey"),
        player_key(F.col("team"), jersey).alias("player_id"),
    )


def classify_lines(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines below the headers with ``reason`` (null for a data line), ``time_s``, ``n_cells`` and ``cut``."""
    body = cells.where(F.col("line_no") > HEADER_LINES)
    time_s = _finite_number(F.get(F.col("cells"), 2))
    n = F.size("cells")
    reason = (
        F.when(_strip(F.col("line")) == "", F.lit("blank"))
        .when(n < 3, F.lit("short"))
        .when(time_s.isNull(), F.lit("bad_time"))
    )
    widths = headers.select("match_id", "team", "width")
    out = body.join(widths, ["match_id", "team"], "left")
    return out.select(
        "match_id",
        "team",
        "line_no",
        "cells",
        time_s.alias("time_s"),
        n.cast("int").alias("n_cells"),
        (n < F.col("width")).alias("cut"),
        reason.alias("reason"),
    )


def data_rows(classified: DataFrame) -> DataFrame:
    """Data lines numbered from 0 per file (``row_idx``) in line order."""
    data = classified.where(F.col("reason").isNull()).drop("reason")
    numbered = with_running_sum(
        data, ["match_id", "team"], ["line_no"], F.lit(1), F.floor(F.col("line_no") / LINE_SLICE), "_n"
    )
    return numbered.withColumn("row_idx", (F.col("_n") - 1).cast("bigint")).drop("_n")


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines below the headers that are not data lines, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("match_id", "team", "line_no", "reason")


def align_teams(rows: DataFrame) -> DataFrame:
    """Pair the i-th data line of the home file with the i-th of the away file (``frame_id = i``)."""
    home = rows.where(F.col("team") == "Home").select(
        "match_id",
        F.col("row_idx").alias("frame_id"),
        F.col("line_no").alias("home_line_no"),
        F.col("time_s").alias("home_time_s"),
        F.col("cells").alias("home_cells"),
    )
    away = rows.where(F.col("team") == "Away").select(
        "match_id",
        F.col("row_idx").alias("frame_id"),
        F.col("line_no").alias("away_line_no"),
        F.col("time_s").alias("away_time_s"),
        F.col("cells").alias("away_cells"),
    )
    return home.join(away, ["match_id", "frame_id"], "inner")


def _roster_arrays(roster: DataFrame) -> DataFrame:
    per_file = roster.groupBy("match_id", "team").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", "player_id"))).alias("cols")
    )
    home = per_file.where(F.col("team") == "Home").select("match_id", F.col("cols").alias("home_cols"))
    away = per_file.where(F.col("team") == "Away").select("match_id", F.col("cols").alias("away_cols"))
    return home.join(away, "match_id", "full")


def _samples(cols: Column, cells: Column, team: str) -> Column:
    def sample(c):
        fx = _finite_number(F.get(cells, c["col_idx"]))
        fy = _finite_number(F.get(cells, c["col_idx"] + 1))
        return F.struct(
            c["player_id"].alias("player_id"),
            F.lit(team).alias("team"),
            round2(fx * PITCH_LENGTH).alias("x"),
            round2(fy * PITCH_WIDTH).alias("y"),
        )

    return F.filter(F.transform(F.coalesce(cols, F.array()), sample), lambda s: s["x"].isNotNull() & s["y"].isNotNull())


def aligned_frames(lines: DataFrame) -> DataFrame:
    """Every aligned frame with its samples array (home in column order, then away), the home
    ball and the home time. The shared first stage of the CSV jobs.

    The split lines are written once, since numbering and pairing them read them several times.
    """
    cells = split_lines(lines)
    headers = written(file_headers(cells), "tracking-headers")
    roster = header_roster(headers)
    rows = data_rows(written(classify_lines(cells, headers), "tracking-cells"))
    pairs = align_teams(rows)
    home_width = headers.where(F.col("team") == "Home").select("match_id", F.col("width").alias("home_width"))
    d = pairs.join(_roster_arrays(roster), "match_id", "left").join(home_width, "match_id", "left")
    samples = F.concat(_samples(F.col("home_cols"), F.col("home_cells"), "Home"), _samples(F.col("away_cols"), F.col("away_cells"), "Away"))
    bx = _finite_number(F.get(F.col("home_cells"), F.col("home_width") - 2))
    by = _finite_number(F.get(F.col("home_cells"), F.col("home_width") - 1))
    ok = bx.isNotNull() & by.isNotNull()
    ball = F.when(
        ok, F.struct((bx * PITCH_LENGTH).alias("x"), (by * PITCH_WIDTH).alias("y"), F.lit(0.0).alias("z"))
    ).otherwise(F.struct(*[F.lit(v).alias(n) for v, n in zip(CENTRE_SPOT, "xyz")]))
    return d.select(
        "match_id",
        "frame_id",
        "home_line_no",
        "away_line_no",
        "home_time_s",
        "away_time_s",
        F.round(F.col("home_time_s") * 1000).cast("bigint").alias("ts_ms"),
        samples.alias("samples"),
        ball.alias("ball"),
        (~ok).alias("ball_imputed"),
    )


def positions(frames: DataFrame) -> DataFrame:
    """One row per present sample of every aligned frame, ``slot`` numbering the frame's samples."""
    return frames.select("match_id", "frame_id", "ts_ms", F.posexplode("samples").alias("slot", "s")).select(
        "match_id", "frame_id", "ts_ms", F.col("slot").cast("int").alias("slot"), "s.player_id", "s.team", "s.x", "s.y"
    )


def player_speed(samples: DataFrame) -> DataFrame:
    """Speed from the same player's sample in an earlier frame, spanning gaps; capped, rounded.

    Of several samples that a player has in that frame, the one with the highest slot counts.
    """
    span = F.floor(F.col("frame_id") / FRAME_SLICE)
    seq = with_previous(
        samples, ["match_id", "player_id"], ["frame_id", "slot"], ["x", "y", "ts_ms"], span, "_prev", skip_ties=True
    )
    dt = F.col("ts_ms") - F.col("_prev.ts_ms")
    raw = F.when(F.col("_prev").isNotNull() & (dt > 0), distance("x", "y", "_prev.x", "_prev.y") / (dt / 1000.0)).otherwise(
        F.lit(0.0)
    )
    return seq.withColumn("speed", cap_speed(raw, SPEED_CAP)).drop("_prev")


def ingest_frames(lines: DataFrame) -> DataFrame:
    """One frame per aligned row: ``match_id, frame_id, ts_ms, ball, ball_imputed, players``.

    ``players`` holds ``(id, team, x, y, vel)`` in slot order with ``vel`` the recomputed
    speed; a frame without present samples has an empty array.
    """
    frames = written(aligned_frames(lines), "tracking-frames")
    speeds = player_speed(positions(frames))
    nested = speeds.groupBy("match_id", "frame_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("slot", F.col("player_id").alias("id"), "team", "x", "y", F.col("speed").alias("vel"))
            )
        ).alias("ps")
    )
    out = frames.select("match_id", "frame_id", "ts_ms", "ball", "ball_imputed").join(nested, ["match_id", "frame_id"], "left")
    players = F.transform(F.coalesce(F.col("ps"), F.array()), lambda p: F.struct(p["id"].alias("id"), p["team"].alias("team"), p["x"].alias("x"), p["y"].alias("y"), p["vel"].alias("vel")))
    return out.select("match_id", "frame_id", "ts_ms", "ball", "ball_imputed", players.cast("array<struct<id:string,team:string,x:double,y:double,vel:double>>").alias("players"))


def dropped_line_counts(lines: DataFrame) -> DataFrame:
    """Lines below the headers dropped per file and reason."""
    cells = split_lines(lines)
    return bad_lines(classify_lines(cells, file_headers(cells))).groupBy("match_id", "team", "reason").count()


def telemetry_messages(frames: DataFrame) -> DataFrame:
    """Ingested frames as telemetry messages: ``key`` the match id text and ``value`` the JSON frame.

    ``seq`` is the frame's position in its match; frame ids are already dense from 0, so no
    numbering pass is needed. Null fields are written, never dropped.
    """
    value = F.to_json(
        F.struct(F.col("ts_ms").alias("timestamp"), "ball", "players"), {"ignoreNullFields": "false"}
    )
    return frames.select("match_id", F.col("frame_id").alias("seq"), F.col("match_id").cast("string").alias("key"), value.alias("value"))
