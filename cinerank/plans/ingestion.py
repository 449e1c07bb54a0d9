"""From raw text deliveries to typed, validated tables.

Each job writes its good rows and a quarantine of rejected lines, then checks
that every input line is accounted for exactly once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.joins import ensure_parallelism, sized_broadcast
from cinerank.session import work_path
from cinerank.sources import dedupe_catalog, read_movie_lines, read_rating_lines
from cinerank.sources.text import movie_line_fields, rating_line_fields, split_movie_fields, split_rating_fields

log = logging.getLogger(__name__)


class LineCountMismatch(RuntimeError):
    """Raised when written rows and quarantined lines do not add up to the input lines."""


def _write_pair(typed: DataFrame, split, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, valid rows under ``_valid=true`` and the quarantine under ``_valid=false``; returns both.

    One parse and one write; each side then reads only its own folder.  Valid
    rows keep no raw line.
    """
    raw = F.when(~F.col("_valid"), F.col("value")).alias("value")
    kept = typed.select(*(raw if c == "value" else c for c in typed.columns if not c.startswith("_")), "_valid")
    kept.write.mode("error").partitionBy("_valid").parquet(folder)
    return split(typed.sparkSession.read.schema(kept.schema).parquet(folder))


def check_counts(lines: DataFrame, *parts: DataFrame, what: str = "lines") -> int:
    """Assert that ``parts`` together hold as many rows as ``lines``; return the input count."""
    n_in = lines.count()
    n_out = sum(p.count() for p in parts)
    if n_in != n_out:
        raise LineCountMismatch(f"{what}: {n_in} in, {n_out} written or quarantined")
    log.info("%s: %d lines in, all written or quarantined", what, n_in)
    return n_in


def ingest_ratings_to(spark: SparkSession, base: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse and validate the rating lines; write both valid rows and quarantine under ``folder``."""
    lines = read_rating_lines(spark, base)
    good, bad = _write_pair(rating_line_fields(ensure_parallelism(lines)), split_rating_fields, folder)
    check_counts(lines, good, bad, what="rating lines")
    return good, bad


def ingest_movies_to(spark: SparkSession, base: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse the catalog lines by the three-field rule; write both valid rows and quarantine."""
    lines = read_movie_lines(spark, base)
    good, bad = _write_pair(movie_line_fields(lines), split_movie_fields, folder)
    check_counts(lines, good, bad, what="movie lines")
    return good, bad


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Typed ratings of the valid rating lines: line_no, user_id, movie_id, rating, ts."""
    good, _ = ingest_ratings_to(spark, base, work_path(spark, "ingest_ratings"))
    return good.select("line_no", "user_id", "movie_id", "rating", "ts")


def ingest_movies(spark: SparkSession, base: str) -> DataFrame:
    """Typed catalog lines with a numeric id: line_no, movie_id, title, genres."""
    good, _ = ingest_movies_to(spark, base, work_path(spark, "ingest_movies"))
    return good.select("line_no", "movie_id", "title", "genres")


def load_and_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Both deliveries parsed, validated and quarantined; each valid rating with its movie.

    Where a movie id is listed more than once the line with the highest
    line_no wins.  The enriched table is written, and the count check covers
    both files and the join (rows out equal valid rating lines).
    """
    folder = work_path(spark, "load_and_enrich")
    ratings, _ = ingest_ratings_to(spark, base, f"{folder}/ratings")
    movies, _ = ingest_movies_to(spark, base, f"{folder}/movies")
    catalog = sized_broadcast(dedupe_catalog(movies))
    enriched = ratings.join(catalog, "movie_id", "left").select(
        "line_no", "user_id", "movie_id", "rating", "ts", "title", "genres"
    )
    enriched.write.mode("error").parquet(f"{folder}/enriched")
    out = spark.read.parquet(f"{folder}/enriched")
    n_valid, n_out = ratings.count(), out.count()
    if n_valid != n_out:
        raise LineCountMismatch(f"enrichment: {n_valid} valid rating lines, {n_out} rows out")
    return out.select("line_no", "user_id", "movie_id", "rating", "ts", "title", "genres")
