"""Typed readers for the rating fact table, the movie catalog and the raw line deliveries.

Schemas are declared here rather than inferred, so a drifting file fails at
the reader instead of producing silently retyped columns downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("value", StringType())])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base`` (one Parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating events: user_id, movie_id, rating, ts (epoch seconds)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(base, "ratings"))


def read_movies(spark: SparkSession, base: str) -> DataFrame:
    """Movie catalog: movie_id, title (with year), pipe-separated genres."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(base, "movies"))


def read_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw rating export lines ``user::movie::rating::ts`` with their line numbers."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(base, "rating_lines"))


def read_movie_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw catalog delivery lines ``id::title::genres`` with their line numbers."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(base, "movie_lines"))
