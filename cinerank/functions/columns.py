"""Scalar column expressions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Genre string of a movie that has no genre, and the value it is repaired to.
NO_GENRE_MARKER = "(no genres listed)"
NO_GENRE_REPLACEMENT = "Drama"

# Movies whose IMAX tag is removed by the genre repair, and the text removed.
IMAX_FIX_IDS = (8965, 54001, 58559, 62999, 3159)
IMAX_TAG_SUFFIX = "|IMAX"

# Bounds of a valid star rating; predictions are clamped to them.
RATING_MIN = 0.5
RATING_MAX = 5.0

# A release year is four ASCII digits in parentheses; the first such group counts.
_YEAR_GROUP = r"\((\d{4})\)"
# The year removed from a title must end it exactly (\z, not $, which also
# matches before a final line terminator).
_TRAILING_YEAR = r"\(\d{4}\)\z"
# Unicode White_Space at either end of a string.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
# From the first '(' to the last ')', across any characters.
_PARENTHETICAL = r"(?s)\(.*\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone; NULL for seconds beyond any date."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).try_cast("int"))


def round_to_week(d: Column | str) -> Column:
    """Nearest Sunday: Sunday stays, Monday-Wednesday go back, Thursday-Saturday forward."""
    return F.next_day(F.date_sub(_col(d), 4), "Sun")


def release_year(title: Column | str) -> Column:
    """Digits of the first '(dddd)' in a title as an integer, else NULL."""
    digits = F.regexp_extract(_col(title), _YEAR_GROUP, 1)
    return F.when(digits != "", digits.cast("int"))


def strip_title_year(title: Column | str) -> Column:
    """Title without a '(dddd)' that ends it, then trimmed of Unicode white space."""
    no_year = F.regexp_replace(_col(title), _TRAILING_YEAR, "")
    return F.regexp_replace(no_year, _EDGE_SPACE, "")


def strip_parenthetical(title: Column | str) -> Column:
    """Title with the span from its first '(' to its last ')' removed, untrimmed."""
    return F.regexp_replace(_col(title), _PARENTHETICAL, "")


def age_when_rated(date_rated: Column | str, year: Column | str) -> Column:
    """Year rated minus release year, raised to 0 when negative; NULL stays NULL."""
    age = F.year(_col(date_rated)) - _col(year)
    return F.when(age < 0, F.lit(0)).otherwise(age).cast("int")


def weeks_between(d: Column | str, first: Column | str) -> Column:
    """Whole weeks from ``first`` to ``d``, rounded half to even."""
    return F.bround(F.datediff(_col(d), _col(first)) / 7.0, 0).cast("int")


def remove_first(s: Column | str, text: str) -> Column:
    """``s`` with the first occurrence of the literal ``text`` removed."""
    s = _col(s)
    pos = F.instr(s, text)
    cut = F.concat(F.substr(s, F.lit(1), pos - 1), F.substr(s, pos + len(text)))
    return F.when(pos > 0, cut).otherwise(s)


def repair_genres(
    movie_id: Column | str,
    genres: Column | str,
    ids: tuple[int, ...] = IMAX_FIX_IDS,
    marker: str = NO_GENRE_MARKER,
    replacement: str = NO_GENRE_REPLACEMENT,
    tag: str = IMAX_TAG_SUFFIX,
) -> Column:
    """The two catalog repairs: the no-genre marker becomes ``replacement``,
    and the listed movies lose the first ``tag``; a leading or lone IMAX stays."""
    g = _col(genres)
    fixed = F.when(g == marker, F.lit(replacement)).otherwise(g)
    return F.when(_col(movie_id).isin(list(ids)), remove_first(fixed, tag)).otherwise(fixed)


def clamp(x: Column | str, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    x = _col(x)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def rmse(prediction: Column | str, actual: Column | str, where: Column | None = None) -> Column:
    """Root mean squared error as an aggregate over the rows where ``where`` holds.

    NULL if any of those rows has a NULL prediction (it is never silently skipped).
    """
    p, y = _col(prediction), _col(actual)
    keep = F.lit(True) if where is None else where
    sq = F.when(keep, (p - y) * (p - y))
    return F.when(F.count_if(keep & p.isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sqrt(F.avg(sq)))


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, exact halves to the even digit."""
    return F.bround(_col(x), digits)


def format_two_decimals(x: Column | str) -> Column:
    """Text with exactly two decimals and a point, no grouping separators."""
    return F.format_string("%.2f", _col(x))
