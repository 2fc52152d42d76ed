"""Column expressions for distances, rounding, labels and player-id parsing.

Each function takes and returns ``Column`` objects, so it compiles into Spark's generated code
and runs on executors without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Veltkamp splitting constant 2**27 + 1: splits a double into two halves of 26 bits each,
# so that a product with a small integer can be formed without rounding error.
_SPLIT = 134217729.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(x1: ColumnOrName, y1: ColumnOrName, x2: ColumnOrName, y2: ColumnOrName) -> Column:
    """Planar Euclidean distance ``sqrt(dx*dx + dy*dy)``; any height is ignored.

    Written as a plain square root rather than ``hypot`` so that the last bit agrees with the
    usual formula at the touch radius.
    """
    dx = _col(x1) - _col(x2)
    dy = _col(y1) - _col(y2)
    return F.sqrt(dx * dx + dy * dy)


def round2(v: ColumnOrName) -> Column:
    """Round to two decimals, half up, as ``floor(v * 100 + 0.5) / 100``."""
    return F.floor(_col(v) * 100 + 0.5) / 100


def cap_speed(speed: ColumnOrName, cap: float = 12.0) -> Column:
    """Cap a speed (a missing speed counts as 0), then round to two decimals."""
    return round2(F.least(F.coalesce(_col(speed), F.lit(0.0)), F.lit(float(cap))))


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, or null when ``den`` is 0 or null, instead of an ANSI error."""
    return F.try_divide(_col(num), _col(den))


def half_up(v: ColumnOrName, digits: int) -> Column:
    """Round a double half up on its exact binary value to ``digits`` decimals.

    ``v * 10**digits`` is rounded by floating point, which can turn a value just below a
    half (such as 1.45, stored as 1.4499999...) into an exact half. The rounding error of that
    product is recovered exactly with a Veltkamp split and decides the ties.
    """
    x = _col(v)
    scale = float(10**digits)
    t = x * scale
    p = x * _SPLIT
    hi = p - (p - x)
    lo = x - hi
    err = (hi * scale - t) + lo * scale
    k = F.floor(t)
    frac = t - k
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    return (k + F.when(up, 1).otherwise(0)) / scale


def format_half_up(v: ColumnOrName, digits: int) -> Column:
    """Text of ``v`` with ``digits`` decimals, rounded half up on the exact value."""
    return F.format_string(f"%.{digits}f", half_up(v, digits))


def player_key(team: ColumnOrName, jersey: ColumnOrName) -> Column:
    """Player id such as ``Home_11`` from a team and a jersey (kept even when empty)."""
    return F.concat(_col(team), F.lit("_"), _col(jersey))


def jersey_of(player_id: ColumnOrName) -> Column:
    """Second ``_``-separated part of a player id, or ``?`` when it is absent or empty."""
    part = F.get(F.split(_col(player_id), "_"), 1)
    return F.coalesce(F.nullif(part, F.lit("")), F.lit("?"))


def side_of(player_id: ColumnOrName) -> Column:
    """``home`` when the id starts with ``Home`` (case-sensitive), else ``away``."""
    return F.when(_col(player_id).startswith("Home"), F.lit("home")).otherwise(F.lit("away"))


def speed_percent(vel: ColumnOrName) -> Column:
    """Speed bar width: 10 per m/s, 100 at 10 m/s or more; a missing speed is 0."""
    return F.least(F.coalesce(_col(vel), F.lit(0.0)) * 10, F.lit(100.0))


def match_clock(ts_ms: ColumnOrName, start_ms: ColumnOrName) -> Column:
    """Elapsed whole seconds as ``MM:SS``; minutes never wrap (``100:05``)."""
    secs = F.floor((_col(ts_ms) - _col(start_ms)) / 1000)
    return F.format_string("%02d:%02d", F.floor(secs / 60), F.pmod(secs, F.lit(60)))


def sorted_map(name: str) -> Column:
    """The map column ``name`` with its entries in ascending key order (as JSON writes them)."""
    return F.map_from_entries(F.array_sort(F.map_entries(name))).alias(name)
