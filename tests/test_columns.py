"""Hand-computed cases for the column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinerank.functions import (
    age_when_rated,
    clamp,
    epoch_to_date,
    format_two_decimals,
    release_year,
    repair_genres,
    rmse,
    round_half_even,
    round_to_week,
    strip_parenthetical,
    strip_title_year,
    weeks_between,
)


def one_col(spark, values, fn, schema):
    df = spark.createDataFrame([(v,) for v in values], f"v {schema}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_release_year_takes_first_group(spark):
    titles = ["Far (1984) (1956)", "No Year", "A (Extended) (2001)", "B (199) (12345)", "C (2001) extra", None]
    assert one_col(spark, titles, release_year, "string") == [1984, None, 2001, None, 2001, None]


def test_strip_title_year_only_at_the_end(spark):
    titles = ["Far (1984) (1956)", "No Year", "  Padded (1999)\t", "Year then space (1999) ", "Nbsp (2001)"]
    assert one_col(spark, titles, strip_title_year, "string") == [
        "Far (1984)",
        "No Year",
        "Padded (1999)",
        "Year then space (1999)",
        "Nbsp",
    ]


def test_strip_parenthetical_untrimmed(spark):
    titles = ["a (b) c (d) e", "Name (1999)", "none", "open ( only", "tab (x\ny)"]
    assert one_col(spark, titles, strip_parenthetical, "string") == ["a  e", "Name ", "none", "open ( only", "tab "]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_epoch_to_date_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_col(spark, [946684799, 946684800, None, -1], epoch_to_date, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(1999, 12, 31), dt.date(2000, 1, 1), None, dt.date(1969, 12, 31)]


def test_round_to_week_nearest_sunday(spark):
    days = [dt.date(2000, 1, d) for d in (2, 3, 5, 6, 8)]
    got = one_col(spark, days, round_to_week, "date")
    assert got == [dt.date(2000, 1, 2), dt.date(2000, 1, 2), dt.date(2000, 1, 2), dt.date(2000, 1, 9), dt.date(2000, 1, 9)]


def test_age_floored_and_null(spark):
    df = spark.createDataFrame(
        [(dt.date(1998, 5, 1), 1999), (dt.date(2005, 1, 1), 1999), (dt.date(2005, 1, 1), None), (None, 1999)],
        "d date, y int",
    )
    assert [r[0] for r in df.select(age_when_rated("d", "y")).collect()] == [0, 6, None, None]


def test_weeks_between_rounds_half_to_even(spark):
    first = dt.date(2000, 1, 1)
    df = spark.createDataFrame([(first + dt.timedelta(days=k), first) for k in (3, 4, 10, 11)], "d date, f date")
    assert [r[0] for r in df.select(weeks_between("d", "f")).collect()] == [0, 1, 1, 2]


def test_clamp_keeps_null(spark):
    assert one_col(spark, [0.2, 3.0, 5.3, None], clamp, "double") == [0.5, 3.0, 5.0, None]


def test_round_and_format(spark):
    df = spark.createDataFrame([(3.125,), (3.5,), (2.0,), (3.375,)], "x double")
    rows = df.select(round_half_even("x", 2).alias("r")).select("r", format_two_decimals("r")).collect()
    assert [tuple(r) for r in rows] == [(3.12, "3.12"), (3.5, "3.50"), (2.0, "2.00"), (3.38, "3.38")]


def test_repair_genres_first_tag_only(spark):
    rows = [
        (8965, "A|IMAX"),
        (54001, "IMAX"),
        (62999, "IMAX|B"),
        (3159, "A|IMAX|B|IMAX"),
        (10, "A|IMAX"),
        (11, "(no genres listed)"),
        (12, "(No Genres Listed)"),
    ]
    df = spark.createDataFrame(rows, "movie_id bigint, genres string")
    got = [r[0] for r in df.select(repair_genres("movie_id", "genres")).collect()]
    assert got == ["A", "IMAX", "IMAX|B", "A|B|IMAX", "A|IMAX", "Drama", "(No Genres Listed)"]


def test_rmse_is_null_when_a_prediction_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "p double, y double")
    assert df.agg(rmse("p", "y")).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (4.0, 2.0)], "p double, y double")
    assert df2.agg(rmse("p", "y")).first()[0] == pytest.approx((2.5) ** 0.5)
