"""Profiles of a rating table: stats per key, genre tags, tagged movies, marginal effects.

Stats are ``avg`` (mean rating) and ``n`` (rows).  Profiles keyed by a movie
attribute aggregate the ratings per movie first and join the catalog after,
so the join sees one row per movie instead of one per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import NO_GENRE_MARKER, epoch_to_date, repair_genres
from cinerank.operators.enrich import per_movie_totals
from cinerank.operators.joins import sized_broadcast

GENRE_SEPARATOR = r"\|"
IMAX_TAG = "IMAX"


def key_stats(rows: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    """Mean and count of non-null ratings per key (NULL one group): key, avg, n."""
    k = F.col(key) if isinstance(key, str) else key
    alias = name or (key if isinstance(key, str) else "key")
    return (
        rows.where(F.col("rating").isNotNull())
        .groupBy(k.alias(alias))
        .agg(F.avg("rating").alias("avg"), F.count(F.lit(1)).alias("n"))
    )


def movie_totals_with(ratings: DataFrame, movies: DataFrame, columns: list[str], how: str = "left") -> DataFrame:
    """Per-movie rating sums and counts joined to catalog ``columns``: movie_id, s, n, columns."""
    dim = sized_broadcast(movies.select("movie_id", *columns))
    return per_movie_totals(ratings).join(dim, "movie_id", how)


def rolled_stats(totals: DataFrame, key: Column | str, name: str, extra: list[Column] | None = None) -> DataFrame:
    """Roll per-movie totals up to ``key``: avg = sum / count, n = count."""
    k = F.col(key) if isinstance(key, str) else key
    return totals.groupBy(k.alias(name)).agg(
        (F.sum("s") / F.sum("n")).alias("avg"), F.sum("n").alias("n"), *(extra or [])
    )


def combo_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per whole genre string: avg, n and movies (distinct movie ids)."""
    totals = movie_totals_with(ratings, movies, ["genres"])
    return rolled_stats(totals, "genres", "genres", [F.count("movie_id").alias("movies")])


def tag_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per single genre tag: avg, n and movies; a rating counts once per tag occurrence."""
    totals = movie_totals_with(ratings, movies, ["genres"])
    tags = totals.select("movie_id", "s", "n", F.explode_outer(F.split("genres", GENRE_SEPARATOR, -1)).alias("genre"))
    return rolled_stats(tags, "genre", "genre", [F.count_distinct("movie_id").alias("movies")])


def tagged_movie_totals(ratings: DataFrame, movies: DataFrame, tag: str = IMAX_TAG) -> DataFrame:
    """Rated movies whose raw genres contain ``tag``: movie_id, title, genres, s, n."""
    tagged = movies.where(F.col("genres").contains(tag))
    return movie_totals_with(ratings, tagged, ["title", "genres"], "inner")


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank`` by ``order``.

    Only for small, already aggregated tables (tens to thousands of rows): the
    window has no partition key, so Spark gathers the table in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank (a top-k sort, then a k-row window)."""
    return ranked(df.orderBy(*order).limit(k), order, name)


def untagged_titles(ratings: DataFrame, movies: DataFrame, marker: str = NO_GENRE_MARKER) -> DataFrame:
    """Distinct titles of rated movies whose genres equal the no-genre marker."""
    marked = movies.where(F.col("genres") == marker)
    return movie_totals_with(ratings, marked, ["title"], "inner").select("title").distinct()


def tagged_summary(ratings: DataFrame, movies: DataFrame, tag: str = IMAX_TAG) -> DataFrame:
    """Tagged titles and combinations before repair; mean, movies and rows still tagged after it."""
    totals = tagged_movie_totals(ratings, movies, tag).withColumn(
        "_after", repair_genres("movie_id", "genres").contains(tag)
    )
    after = F.col("_after")
    return totals.agg(
        F.count_distinct("title").alias("titles"),
        F.count_distinct("genres").alias("combos"),
        (F.sum(F.when(after, F.col("s"))) / F.sum(F.when(after, F.col("n")))).alias("avg_after"),
        F.count_distinct(F.when(after, F.col("movie_id"))).alias("movies_after"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("n_after"),
    )


def tenure_day_stats(ratings: DataFrame) -> DataFrame:
    """Stats per days since the user's first rating (rows with rating and ts).

    Ratings are first summed per (user, date), so the per-user window runs over
    at most one row per calendar day even for the heaviest user.
    """
    daily = (
        ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", epoch_to_date("ts").alias("d"))
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    first = F.min("d").over(Window.partitionBy("user_id"))
    days = daily.withColumn("days_since_first", F.datediff("d", first).cast("int"))
    return rolled_stats(days, "days_since_first", "days_since_first")


def marginal_effects(rows: DataFrame, features: list[str], mu: float) -> DataFrame:
    """Mean of ``rating - mu`` per level of each feature on its own: feature, level, effect, n.

    One pass: every row contributes one (feature, level) pair per feature and
    a single aggregate (partial on the map side) handles all features.  Levels
    are text; a NULL level is its own group.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
    )
    exploded = rows.select(pairs.alias("p"), (F.col("rating") - F.lit(mu)).alias("_r"))
    return exploded.groupBy(F.col("p.feature").alias("feature"), F.col("p.level").alias("level")).agg(
        F.avg("_r").alias("effect"), F.count(F.lit(1)).alias("n")
    )


def effect_histogram(effects: DataFrame, bins_for: dict[str, int], default_bins: int) -> DataFrame:
    """Equal-width histogram of effects per feature: feature, bin, centre, count.

    width = (max - min) / (bins - 1); bin = ceil(effect / width - 0.5), so bins
    are centred on multiples of width and right-closed.  A zero width puts all
    levels in bin 0 centred on their common value.
    """
    bins_expr: Column = F.lit(default_bins)
    for feature, b in bins_for.items():
        bins_expr = F.when(F.col("feature") == feature, F.lit(b)).otherwise(bins_expr)
    ranges = effects.groupBy("feature").agg(F.min("effect").alias("_lo"), F.max("effect").alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / (bins_expr - 1))
    joined = effects.join(F.broadcast(ranges), "feature")
    w = F.col("_w")
    b = F.when(w == 0, F.lit(0)).otherwise(F.ceil(F.col("effect") / w - 0.5)).cast("long")
    centre = F.when(w == 0, F.col("_lo")).otherwise(F.col("bin") * w)
    binned = joined.select("feature", b.alias("bin"), "_w", "_lo")
    counts = binned.groupBy("feature", "bin", "_w", "_lo").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("feature", "bin", centre.alias("centre"), "count")
