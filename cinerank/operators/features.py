"""Per-rating features: dates, weeks, movie age and tenure since a user's first rating.

Per-user first dates are an aggregate joined back on user_id, not a window:
a join lets adaptive execution split a heavy user's partition, whereas a
window would sort all of that user's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import age_when_rated, epoch_to_date, round_to_week, weeks_between


def add_date_features(rows: DataFrame) -> DataFrame:
    """Add date_rated (UTC), week_rated (nearest Sunday) and, when release_year exists, age_rated."""
    out = rows.withColumn("date_rated", epoch_to_date("ts")).withColumn("week_rated", round_to_week("date_rated"))
    if "release_year" in rows.columns:
        out = out.withColumn("age_rated", age_when_rated("date_rated", "release_year"))
    return out


def first_rating_dates(rows: DataFrame) -> DataFrame:
    """Earliest UTC rating date per user over rows with a timestamp: user_id, first_rated."""
    return (
        rows.where(F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min(epoch_to_date("ts")).alias("first_rated"))
    )


def shared_first_dates(rows: DataFrame, holdout: str = "validation", split_col: str = "split") -> DataFrame:
    """Per user, the earlier of the first dates in the hold-out and in the other rows.

    Defined only for users with dated rows on both sides; others get no row,
    so their tenure is NULL (a level of its own when a model is fitted).
    """
    d = epoch_to_date("ts")
    is_holdout = F.col(split_col) == holdout
    firsts = rows.groupBy("user_id").agg(
        F.min(F.when(~is_holdout, d)).alias("_first_rest"),
        F.min(F.when(is_holdout, d)).alias("_first_holdout"),
    )
    return firsts.where(F.col("_first_rest").isNotNull() & F.col("_first_holdout").isNotNull()).select(
        "user_id", F.least("_first_rest", "_first_holdout").alias("first_rated")
    )


def add_weeks_since_first(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Attach first_rated and weeks_since_first (rounded half to even; NULL without a first date)."""
    date = F.col("date_rated") if "date_rated" in rows.columns else epoch_to_date("ts")
    return rows.join(firsts, "user_id", "left").withColumn(
        "weeks_since_first", weeks_between(date, F.col("first_rated"))
    )
