"""Effects of the terms that describe an item (a year, tags, pairs of tags) on its ratings, fitted together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

PENALTY = 4.75
# The terms come from a vocabulary of tags, not from the ratings.  One dense matrix of them takes 288 MB at this bound.
MAX_TERMS = 6000


def movie_terms(release_year: Column, genres: Column) -> Column:
    """The release year, each distinct non-empty tag and each unordered pair of tags, as texts."""
    tags = F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), lambda tag: tag != "")))
    later = lambda tag: F.filter(tags, lambda other: other > tag)
    pairs = F.flatten(F.transform(tags, lambda tag: F.transform(later(tag), lambda other: F.concat(F.lit("pair:"), tag, F.lit("|"), other))))
    year = F.when(release_year.isNull(), F.array().cast("array<string>")).otherwise(
        F.array(F.concat(F.lit("year:"), release_year.cast("string")))
    )
    return F.concat(year, F.transform(tags, lambda tag: F.concat(F.lit("tag:"), tag)), pairs)


def fit_term_effects(items: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(term, effect): the effects that explain the items' deviations best, with ``penalty`` on their squares.

    ``items`` holds per item its distinct ``terms``, the number ``n`` of its ratings and the sum ``s`` of
    their deviations from the mean.  The sum over all ratings of (deviation - the item's effects)^2 plus
    ``penalty`` times the sum of the squared effects is least.  Spark adds the products of terms up; only
    the matrix of terms is solved on the driver.
    """
    spark = items.sparkSession
    cells = materialize(items.select("n", "s", "terms", F.explode("terms").alias("term")), "item_terms")
    right = cells.groupBy("term").agg(F.sum("s").alias("s"))
    names = right.limit(MAX_TERMS + 1).toPandas().sort_values("term")
    if len(names) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} different terms")
    place = {term: i for i, term in enumerate(names["term"])}
    products = cells.select("n", "term", F.explode("terms").alias("other")).groupBy("term", "other").agg(F.sum("n").alias("n"))
    products = products.toPandas()
    matrix = penalty * np.eye(len(names))
    matrix[products["term"].map(place).astype(int), products["other"].map(place).astype(int)] += products["n"].astype(float)
    effects = np.linalg.solve(matrix, names["s"].to_numpy(dtype=float))
    rows = [(term, float(effect)) for term, effect in zip(names["term"], effects)]
    return materialize(spark.createDataFrame(rows, "term string, effect double"), "term_effects")
