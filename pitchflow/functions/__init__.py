"""Scalar Column expressions shared by the operators (all JVM-side, no Python per row)."""

from pitchflow.functions.columns import (
    cap_speed,
    distance,
    format_half_up,
    half_up,
    jersey_of,
    match_clock,
    player_key,
    round2,
    safe_divide,
    side_of,
    sorted_map,
    speed_percent,
)
