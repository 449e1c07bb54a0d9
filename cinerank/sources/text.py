"""Parsing and validation of text deliveries, and the residual triple text format.

Each parser returns the typed rows and a quarantine of the lines it rejected
(line number and raw value), so that no input line is ever dropped silently.
All parsing is built-in string and cast expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

TRIPLES_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("residual", DoubleType()),
    ]
)

# Anchored with \z: Java's $ would also match before a final line terminator.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FIELD_SPACE = " \t"


def drop_trailing_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(value.endswith("\r"), F.substr(value, F.lit(1), F.length(value) - 1)).otherwise(value)


def _integer(field: Column) -> Column:
    """A decimal integer field as BIGINT, NULL when it is not one (or overflows)."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def rating_line_fields(lines: DataFrame) -> DataFrame:
    """Typed fields of ``user::movie::rating::ts`` lines plus a validity flag ``_valid``."""
    parts = F.split(drop_trailing_cr(F.col("value")), "::", -1)
    fields = [F.trim(F.get(parts, i), F.lit(_FIELD_SPACE)) for i in range(4)]
    user, movie, rating_text, ts = fields
    rating = F.when(rating_text.rlike(_DECIMAL), rating_text.try_cast("double"))
    on_grid = (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)
    typed = lines.select(
        "line_no",
        "value",
        F.size(parts).alias("_n"),
        _integer(user).alias("user_id"),
        _integer(movie).alias("movie_id"),
        rating.alias("rating"),
        _integer(ts).alias("ts"),
        on_grid.alias("_on_grid"),
    )
    valid = (
        (F.col("_n") == 4)
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.coalesce(F.col("_on_grid"), F.lit(False))
    )
    return typed.withColumn("_valid", valid)


def split_rating_fields(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed ratings and quarantined raw lines of ``rating_line_fields`` output."""
    good = typed.where("_valid").select("line_no", "user_id", "movie_id", "rating", "ts")
    bad = typed.where(~F.col("_valid")).select("line_no", "value")
    return good, bad


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rating lines into typed ratings and a quarantine.

    A valid line has exactly four ``::`` fields, each non-empty once spaces
    and tabs are trimmed; user, movie and ts are decimal integers and the
    rating is a multiple of 0.5 from 0.5 to 5.  Repeated lines are all kept.
    """
    return split_rating_fields(rating_line_fields(lines))


def movie_line_fields(lines: DataFrame) -> DataFrame:
    """Typed fields of ``id::title::genres`` lines plus ``_valid``: whether the id is an integer."""
    parts = F.split(drop_trailing_cr(F.col("value")), "::", 3)
    field = [F.coalesce(F.get(parts, i), F.lit("")) for i in range(3)]
    typed = lines.select(
        "line_no",
        "value",
        _integer(field[0]).alias("movie_id"),
        field[1].alias("title"),
        field[2].alias("genres"),
    )
    return typed.withColumn("_valid", F.col("movie_id").isNotNull())


def split_movie_fields(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed catalog rows and quarantined raw lines of ``movie_line_fields`` output."""
    good = typed.where("_valid").select("line_no", "movie_id", "title", "genres")
    bad = typed.where(~F.col("_valid")).select("line_no", "value")
    return good, bad


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalog lines into typed movies and a quarantine of lines without a numeric id.

    A line splits at its first two ``::`` only: id, title, and the rest
    (``::`` included) as genres.  Missing fields become empty strings and
    title and genres are kept byte for byte.
    """
    return split_movie_fields(movie_line_fields(lines))


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One row per movie_id: the catalog line with the highest line_no wins.

    A plain aggregate (partial on the map side), not a window, so a movie
    listed many times never gathers its lines into one sorted partition.
    """
    latest = F.max_by(F.struct("title", "genres"), F.col("line_no"))
    return catalog.groupBy("movie_id").agg(latest.alias("_m")).select("movie_id", "_m.title", "_m.genres")


def write_triples(triples: DataFrame, path: str) -> None:
    """Write ``user_id movie_id residual`` lines, one space apart, no header."""
    (
        triples.select("user_id", "movie_id", "residual")
        .write.mode("error")
        .option("sep", " ")
        .option("header", "false")
        .csv(path)
    )


def read_triples(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read triple files back as typed rows, and the lines that did not parse.

    Doubles are written in Java's round-trip form and parsed back exactly.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), " ", -1)
    typed = lines.select(
        F.col("value"),
        F.size(parts).alias("_n"),
        _integer(F.get(parts, 0)).alias("user_id"),
        _integer(F.get(parts, 1)).alias("movie_id"),
        F.get(parts, 2).try_cast("double").alias("residual"),
    )
    ok = (F.col("_n") == 3) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("residual").isNotNull()
    good = typed.where(ok).select("user_id", "movie_id", "residual")
    bad = typed.where(~ok).select("value")
    return good, bad
