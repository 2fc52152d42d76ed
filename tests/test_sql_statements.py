"""The archive, match-sheet and tracking-file jobs agree with their plain SQL statements.

Each statement runs in DuckDB over the same Parquet tables (registered under their own
names) and the rows must equal what the Spark job returns, both on the small tables and on
the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from pitchflow.plans import archive, tracking

TABLES = ["pass_archive", "match_sheet", "tracking_csv"]

CASES = {
    "pass_archive_clean": (archive.pass_archive_clean, archive.VALID_PASSES_SQL),
    "pass_archive_rejects": (archive.pass_archive_rejects, archive.REJECTED_PASSES_SQL),
    "archive_pass_counts": (archive.archive_pass_counts, archive.PASS_MATRIX_SQL),
    "archive_top_passers": (archive.archive_top_passers, archive.TOP_PASSERS_SQL),
    "match_sheet_latest": (archive.match_sheet_latest, archive.LATEST_SHEET_SQL),
    "match_sheet_merge": (archive.match_sheet_merge, archive.LATEST_SHEET_SQL),
    "passes_by_competition": (archive.passes_by_competition, archive.PASSES_BY_COMPETITION_SQL),
    "header_roster": (tracking.header_roster, tracking.TRACKING_ROSTER_SQL),
    "csv_data_rows": (tracking.csv_data_rows, tracking.TRACKING_DATA_LINES_SQL),
    "csv_bad_lines": (tracking.csv_bad_lines, tracking.TRACKING_BAD_LINES_SQL),
    "align_teams": (tracking.align_teams, tracking.TRACKING_PAIRS_SQL),
    "csv_alignment_drift": (tracking.csv_alignment_drift, tracking.TRACKING_DRIFT_SQL),
    "csv_ball": (tracking.csv_ball, tracking.TRACKING_BALL_SQL),
    "csv_ball_imputation": (tracking.csv_ball_imputation, tracking.TRACKING_BALL_IMPUTATION_SQL),
    "csv_positions": (tracking.csv_positions, tracking.TRACKING_POSITIONS_SQL),
    "csv_player_presence": (tracking.csv_player_presence, tracking.TRACKING_PRESENCE_SQL),
}


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _folders(data_root):
    out = [f"{data_root}/sf0.001", f"{data_root}/sf0.01"]
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    return out


@pytest.fixture(scope="module")
def folders(data_root):
    return _folders(data_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folders, name):
    job, sql = CASES[name]
    for folder in folders:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        got_df = job(spark, folder)
        cols = got_df.columns
        want = _rows(con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall())
        got = _rows(tuple(r) for r in got_df.collect())
        assert got == want, f"{name} differs on {folder}"
