"""Exploration reports over the ratings and the catalog.

Genre and tag profiles see the catalog's raw genres, before any repair.
Every report that groups by a movie attribute aggregates per movie first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import (
    age_when_rated as age_expr,
    epoch_to_date as date_expr,
    format_two_decimals,
    release_year,
    repair_genres as repaired_expr,
    round_half_even,
    round_to_week as week_expr,
    strip_parenthetical as strip_paren_expr,
    strip_title_year as strip_year_expr,
)
from cinerank.operators import profile
from cinerank.operators.enrich import enrich_ratings as enrich, movie_dimension
from cinerank.operators.features import first_rating_dates
from cinerank.operators.joins import sized_broadcast
from cinerank.plans.modeling import feature_rows
from cinerank.sources import read_movies, read_ratings

MARGINAL_FEATURES = [
    "movie_id",
    "user_id",
    "release_year",
    "age_rated",
    "week_rated",
    "weeks_since_first",
    "genres",
]
HISTOGRAM_BINS = {"movie_id": 10, "user_id": 10}
HISTOGRAM_DEFAULT_BINS = 15


def _rated(spark: SparkSession, base: str) -> DataFrame:
    return read_ratings(spark, base).where(F.col("rating").isNotNull())


# ---------------------------------------------------------------- whole-table summaries


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users, distinct movies (NULL counts once), rows and mean rating."""
    r = _rated(spark, base)
    return r.agg(
        F.count_distinct("user_id").alias("users"),
        (F.count_distinct("movie_id") + F.max(F.col("movie_id").isNull().cast("long"))).alias("movies"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg"),
    )


# Requested relative error of the approximate distinct counts.  Spark turns it
# into HyperLogLog++ precision 15 (2^15 registers, about 0.58% standard
# error), so a 2% error is 3.5 standard errors away; the next precision up
# doubles the work for accuracy the summary does not need.
APPROX_DISTINCT_RSD = 0.0065


def approx_dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """dataset_summary with HyperLogLog++ distinct counts (about 0.6% standard error) for huge inputs."""
    r = _rated(spark, base)
    rsd = APPROX_DISTINCT_RSD
    return r.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"),
        (F.approx_count_distinct("movie_id", rsd) + F.max(F.col("movie_id").isNull().cast("long"))).cast("long").alias("movies"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg"),
    )


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per rating value, with the overall mean on every row."""
    per_value = _rated(spark, base).groupBy("rating").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_s"))
    everything = Window.partitionBy()
    overall = F.sum("_s").over(everything) / F.sum("n").over(everything)
    return per_value.select("rating", "n", overall.alias("overall_avg"))


def mean_of_means(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean of per-movie means and of per-user means."""
    r = _rated(spark, base)
    movie = r.groupBy("movie_id").agg(F.avg("rating").alias("m")).select(F.lit("movie").alias("kind"), "m")
    user = r.groupBy("user_id").agg(F.avg("rating").alias("m")).select(F.lit("user").alias("kind"), "m")
    both = movie.unionByName(user)
    return both.agg(
        F.avg(F.when(F.col("kind") == "movie", F.col("m"))).alias("movie_mean"),
        F.avg(F.when(F.col("kind") == "user", F.col("m"))).alias("user_mean"),
    )


def negative_age_audit(spark: SparkSession, base: str) -> DataFrame:
    """Ratings dated in a year before their movie's release year, and all rows."""
    per_year = read_ratings(spark, base).groupBy("movie_id", F.year(date_expr("ts")).alias("y")).agg(
        F.count(F.lit(1)).alias("c")
    )
    dim = sized_broadcast(read_movies(spark, base).select("movie_id", release_year("title").alias("release_year")))
    joined = per_year.join(dim, "movie_id", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("y") < F.col("release_year"), F.col("c"))), F.lit(0)).cast("long").alias("n_negative"),
        F.sum("c").cast("long").alias("n_rows"),
    )


# ---------------------------------------------------------------- stats per key


def movie_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per movie_id."""
    return profile.key_stats(read_ratings(spark, base), "movie_id")


def user_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per user_id."""
    return profile.key_stats(read_ratings(spark, base), "user_id")


def title_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per exact catalog title; ids sharing a title merge."""
    totals = profile.movie_totals_with(read_ratings(spark, base), read_movies(spark, base), ["title"])
    return profile.rolled_stats(totals, "title", "title")


def release_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per release year (NULL: no year or unknown movie)."""
    dim = movie_dimension(read_movies(spark, base))
    totals = profile.movie_totals_with(read_ratings(spark, base), dim, ["release_year"])
    return profile.rolled_stats(totals, "release_year", "release_year")


def age_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per movie age when rated (negative ages floored to 0)."""
    rated = _rated(spark, base)
    per_year = rated.groupBy("movie_id", F.trunc(date_expr("ts"), "year").alias("d")).agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")
    )
    dim = sized_broadcast(movie_dimension(read_movies(spark, base)).select("movie_id", "release_year"))
    joined = per_year.join(dim, "movie_id", "left")
    return profile.rolled_stats(joined, age_expr("d", "release_year"), "age_rated")


def daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per UTC day rated (NULL ts one group)."""
    return profile.key_stats(read_ratings(spark, base), date_expr("ts"), "date_rated")


def weekly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per rating week, dated by the nearest Sunday."""
    return profile.key_stats(read_ratings(spark, base), week_expr(date_expr("ts")), "week_rated")


def tenure_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per number of days since the user's first rating."""
    return profile.tenure_day_stats(read_ratings(spark, base))


# ---------------------------------------------------------------- genres


def genre_combo_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating, count and distinct movies per whole raw genre string."""
    return profile.combo_stats(read_ratings(spark, base), read_movies(spark, base)).select("genres", "avg", "n", "movies")


def genre_combo_sparsity(spark: SparkSession, base: str) -> DataFrame:
    """How thin the combinations are: ranges of movies and ratings, counts of small ones."""
    c = genre_combo_stats(spark, base)
    return c.agg(
        F.count(F.lit(1)).alias("combos"),
        F.min("movies").alias("min_movies"),
        F.max("movies").alias("max_movies"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        F.count_if(F.col("movies") < 5).alias("few_movies"),
        F.count_if(F.col("n") < 50).alias("few_ratings"),
    )


def genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating, count and distinct movies per single raw genre tag."""
    return profile.tag_stats(read_ratings(spark, base), read_movies(spark, base)).select("genre", "avg", "n", "movies")


def genre_time_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per single raw genre tag and UTC calendar year rated.

    Shows whether genre effects drift over the years a model treats as one
    fixed effect.  Ratings are summed per (movie, year) before the catalog
    join and the tag explode, so the explode sees one row per movie and year.
    A missing timestamp is a NULL year; a movie missing from the catalog is a
    NULL tag.
    """
    year = F.year(date_expr("ts"))
    totals = (
        _rated(spark, base)
        .groupBy("movie_id", year.alias("year_rated"))
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    dim = sized_broadcast(read_movies(spark, base).select("movie_id", "genres"))
    tags = totals.join(dim, "movie_id", "left").select(
        "year_rated", "s", "n", F.explode_outer(F.split("genres", profile.GENRE_SEPARATOR, -1)).alias("genre")
    )
    return tags.groupBy("genre", "year_rated").agg((F.sum("s") / F.sum("n")).alias("avg"), F.sum("n").alias("n"))


def formatted_genre_means(spark: SparkSession, base: str) -> DataFrame:
    """Per genre tag: mean rounded half to even to two decimals, and as text."""
    g = genre_stats(spark, base).where(F.col("genre").isNotNull())
    rounded = round_half_even("avg", 2)
    return g.select("genre", rounded.alias("avg_rounded"), format_two_decimals(rounded).alias("avg_text"))


def genre_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Genre tags ranked by mean rating and by count (ties by genre)."""
    g = genre_stats(spark, base).where(F.col("genre").isNotNull()).select("genre", "avg", "n")
    g = profile.ranked(g, [F.desc("avg"), F.asc("genre")], "rank_by_avg")
    return profile.ranked(g, [F.desc("n"), F.asc("genre")], "rank_by_n")


def combos_by_movie_count(spark: SparkSession, base: str) -> DataFrame:
    """All genre combinations ranked by distinct movies, descending (ties by genres)."""
    c = genre_combo_stats(spark, base).where(F.col("genres").isNotNull())
    return profile.ranked(c, [F.desc("movies"), F.asc("genres")]).select("rank", "genres", "movies", "avg", "n")


def top_genre_combos(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-rated genre combinations, with no minimum count."""
    c = genre_combo_stats(spark, base).where(F.col("genres").isNotNull())
    return profile.top_k(c, [F.desc("avg"), F.asc("genres")], 10).select("rank", "genres", "avg", "n", "movies")


def explode_genres(spark: SparkSession, base: str) -> DataFrame:
    """One row per genre tag of each catalog movie, with its 1-based position."""
    m = read_movies(spark, base)
    return m.select("movie_id", F.posexplode(F.split("genres", profile.GENRE_SEPARATOR, -1)).alias("p", "genre")).select(
        "movie_id", (F.col("p") + 1).cast("int").alias("pos"), "genre"
    )


def repair_genres(spark: SparkSession, base: str) -> DataFrame:
    """The catalog with the no-genre marker replaced and IMAX removed for the listed ids."""
    m = read_movies(spark, base)
    return m.select("movie_id", "title", repaired_expr("movie_id", "genres").alias("genres"))


# ---------------------------------------------------------------- the IMAX tag


def tagged_movie_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and count per rated movie whose raw genres carry IMAX."""
    t = profile.tagged_movie_totals(read_ratings(spark, base), read_movies(spark, base))
    return t.select("movie_id", "title", "genres", (F.col("s") / F.col("n")).alias("avg"), "n")


def tagged_by_popularity(spark: SparkSession, base: str) -> DataFrame:
    """IMAX movies with more than 60 ratings, by count descending (ties by movie_id)."""
    t = tagged_movie_stats(spark, base).where(F.col("n") > 60)
    return profile.ranked(t, [F.desc("n"), F.asc("movie_id")]).select(
        "rank", "movie_id", "title", "genres", "avg", "n"
    )


def tagged_combo_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per genre combination of IMAX movies: movies, ratings and the mean of movie means."""
    t = tagged_movie_stats(spark, base)
    return t.groupBy("genres").agg(
        F.count(F.lit(1)).alias("observations"), F.sum("n").alias("n"), F.avg("avg").alias("average")
    )


def tagged_summary(spark: SparkSession, base: str) -> DataFrame:
    """IMAX titles and combinations before repair, and what is still tagged after it."""
    return profile.tagged_summary(read_ratings(spark, base), read_movies(spark, base))


def distinct_untagged_titles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct titles of rated movies listed with no genre."""
    return profile.untagged_titles(read_ratings(spark, base), read_movies(spark, base))


# ---------------------------------------------------------------- rows and columns


def enrich_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every rating row with its movie's title and genres (NULL when unknown)."""
    return enrich(read_ratings(spark, base), read_movies(spark, base))


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """First six enriched rows by user, movie, ts and rating (NULLs first).

    The top-6 sort runs on the ratings alone; only those six rows meet the catalog.
    """
    order = [F.asc_nulls_first(c) for c in ("user_id", "movie_id", "ts", "rating")]
    head = profile.top_k(read_ratings(spark, base), order, 6)
    m = sized_broadcast(read_movies(spark, base))
    return head.join(m, "movie_id", "left").select("rank", "user_id", "movie_id", "rating", "ts", "title", "genres")


def first_rating_date(spark: SparkSession, base: str) -> DataFrame:
    """Earliest UTC rating date per user."""
    return first_rating_dates(read_ratings(spark, base))


def days_since_first(spark: SparkSession, base: str) -> DataFrame:
    """Each rated row with its UTC date, the user's first rating date and the days between.

    The first date is the earliest over the user's rated, dated rows, found by
    a grouped aggregate joined back on user_id (a heavy user's rows are split
    by adaptive execution, not sorted in one window task).  Rows without a
    timestamp keep NULL dates.  Grouping this table by days_since_first gives
    the tenure profile.
    """
    rated = _rated(spark, base)
    firsts = first_rating_dates(rated)
    d = date_expr("ts")
    return rated.join(firsts, "user_id", "left").select(
        "user_id",
        "movie_id",
        "ts",
        "rating",
        d.alias("date_rated"),
        "first_rated",
        F.datediff(d, F.col("first_rated")).cast("int").alias("days_since_first"),
    )


def epoch_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Each rating's UTC date, whatever the session time zone."""
    r = read_ratings(spark, base)
    return r.select("user_id", "movie_id", "ts", date_expr("ts").alias("date_rated"))


def round_to_week(spark: SparkSession, base: str) -> DataFrame:
    """Each dated rating's UTC date and its nearest Sunday."""
    r = read_ratings(spark, base).where(F.col("ts").isNotNull())
    d = date_expr("ts")
    return r.select("user_id", "movie_id", "ts", d.alias("date_rated"), week_expr(d).alias("week_rated"))


def age_when_rated(spark: SparkSession, base: str) -> DataFrame:
    """Each rating's movie release year and the movie's age in years when rated."""
    dim = movie_dimension(read_movies(spark, base)).select("movie_id", "release_year")
    r = read_ratings(spark, base).join(sized_broadcast(dim), "movie_id", "left")
    return r.select(
        "user_id", "movie_id", "ts", "release_year", age_expr(date_expr("ts"), "release_year").alias("age_rated")
    )


def extract_release_year(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog movie's release year: the first '(dddd)' in its title."""
    return read_movies(spark, base).select("movie_id", release_year("title").alias("release_year"))


def strip_title_year(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog title without a trailing '(dddd)', trimmed."""
    return read_movies(spark, base).select("movie_id", strip_year_expr("title").alias("name"))


def strip_parenthetical(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog title with its first-'(' to last-')' span removed, untrimmed."""
    return read_movies(spark, base).select("movie_id", strip_paren_expr("title").alias("stripped"))


# ---------------------------------------------------------------- effects and trends


def marginal_effects(spark: SparkSession, base: str) -> DataFrame:
    """Mean of rating minus the overall mean per level of each of seven features, each alone."""
    rows = feature_rows(spark, base).where(F.col("rating").isNotNull())
    mu = float(_rated(spark, base).agg(F.avg("rating")).first()[0] or 0.0)
    return profile.marginal_effects(rows, MARGINAL_FEATURES, mu)


def effect_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms of the marginal effects: 10 bins for movie and user, 15 otherwise."""
    return profile.effect_histogram(marginal_effects(spark, base), HISTOGRAM_BINS, HISTOGRAM_DEFAULT_BINS)


# ---------------------------------------------------------------- activity and repeats

# Bands of ratings per user: (label, lowest count, highest count); the last is open-ended.
ACTIVITY_BANDS = [("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("over 100", 101, None)]


def user_activity_bands(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by how many ratings they gave: users, ratings, share of all ratings, mean rating.

    Sizes the cold-start problem: the warm hold-out returns the rows of users
    too thin to be held out to training.
    """
    per_user = _rated(spark, base).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(ACTIVITY_BANDS):
        cond = F.col("c") >= lo if hi is None else F.col("c").between(lo, hi)
        band = F.when(cond, F.lit(label)).otherwise(band)
    bands = per_user.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("c").alias("n"), (F.sum("s") / F.sum("c")).alias("avg")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return bands.select("band", "users", "n", share.alias("share"), "avg")


def rerate_audit(spark: SparkSession, base: str) -> DataFrame:
    """How often a user rates the same movie again, and whether the value changes.

    One row: pairs rated more than once, rows in those pairs, pairs whose
    values differ, and the mean spread (highest minus lowest value) over the
    repeated pairs.  Decides whether repeats should count once in a model.
    """
    pairs = _rated(spark, base).where(F.col("movie_id").isNotNull()).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.min("rating").alias("lo"), F.max("rating").alias("hi")
    )
    repeated = pairs.where(F.col("c") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("hi") > F.col("lo")).alias("changed"),
        F.avg(F.col("hi") - F.col("lo")).alias("mean_spread"),
    )
