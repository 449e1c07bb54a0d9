"""Attach catalog attributes to ratings.

The catalog is a dimension: features that depend only on the movie (release
year, repaired genres) are derived once per movie here, before the join,
instead of once per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import release_year, repair_genres
from cinerank.operators.joins import sized_broadcast

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def movie_dimension(movies: DataFrame) -> DataFrame:
    """Catalog with derived per-movie features: release_year and repaired ``genres_fixed``."""
    return movies.select(
        "movie_id",
        "title",
        "genres",
        release_year("title").alias("release_year"),
        repair_genres("movie_id", "genres").alias("genres_fixed"),
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every rating row, repeats included, with its movie's title and genres.

    A NULL or unknown movie_id gets NULL attributes; the row count never changes
    because the catalog has one row per movie_id.  ``extra`` names further
    columns of ``movies`` to carry along (for example those of ``movie_dimension``).
    """
    cols = ["movie_id", "title", "genres", *(extra or [])]
    dim = sized_broadcast(movies.select(*cols))
    return ratings.select(*RATING_COLUMNS).join(dim, "movie_id", "left").select(
        *RATING_COLUMNS, *cols[1:]
    )


def per_movie_totals(ratings: DataFrame) -> DataFrame:
    """Sum and count of non-null ratings per movie_id (NULL one group).

    Profiles aggregate here first: the partial aggregate runs before the
    shuffle, so a movie that holds a large share of all rows costs one row
    per task, and the later catalog join sees one row per movie.
    """
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )
