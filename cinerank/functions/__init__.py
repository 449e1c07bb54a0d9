"""Column expressions shared by the operators; all of them are built-in Spark SQL."""

from cinerank.functions.columns import (
    IMAX_FIX_IDS,
    NO_GENRE_MARKER,
    age_when_rated,
    clamp,
    epoch_to_date,
    format_two_decimals,
    release_year,
    remove_first,
    repair_genres,
    rmse,
    round_half_even,
    round_to_week,
    strip_parenthetical,
    strip_title_year,
    weeks_between,
)

__all__ = [
    "IMAX_FIX_IDS",
    "NO_GENRE_MARKER",
    "age_when_rated",
    "clamp",
    "epoch_to_date",
    "format_two_decimals",
    "release_year",
    "remove_first",
    "repair_genres",
    "rmse",
    "round_half_even",
    "round_to_week",
    "strip_parenthetical",
    "strip_title_year",
    "weeks_between",
]
