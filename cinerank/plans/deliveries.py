"""A later delivery of ratings joined to what is already there: latest opinions and hold-out sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.splits import draw_stratified, strata_breaks, warm_holdout_split
from cinerank.plans.ingestion import ingest_ratings_to
from cinerank.plans.modeling import rated_rows
from cinerank.session import materialize, work_path

log = logging.getLogger(__name__)

# Salt of the draw from delivered rows; each delivery is drawn from once.
DELIVERY_SALT = "1:delivery"


def current_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's latest rating of each movie over the history and a later delivery.

    The latest ``ts`` wins and a missing one is the oldest.  Of rows with the same ``ts`` a
    delivered line beats the history and the last line the others; within the history the highest
    rating wins.  ``events`` counts the distinct (rating, ts) of the pair.  Invalid lines go to a
    quarantine, and how many pairs are new, changed and unchanged is logged.
    """
    lines, _ = ingest_ratings_to(spark, base, work_path(spark, "delivered_ratings"))
    history = rated_rows(spark, base).withColumn("line_no", F.lit(None).cast("long"))
    rows = history.unionByName(lines.select(*history.columns))
    # Repeats go first, so that a pair that occurs very often is a few rows per task.
    events = rows.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.max("line_no").alias("line_no"), F.bool_or(F.col("line_no").isNull()).alias("known")
    )
    # Structs compare field by field, with NULL below every value.
    pairs = events.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "line_no", "rating")).alias("now"),
        F.max(F.when(F.col("known"), F.struct("ts", "rating"))).alias("before"),
        F.count("*").alias("events"),
    )
    same = F.struct("now.ts", "now.rating").eqNullSafe(F.col("before"))
    kind = F.when(F.col("before").isNull(), "new").when(same, "unchanged").otherwise("changed")
    out = materialize(
        pairs.select("user_id", "movie_id", "now.rating", "now.ts", "events", kind.alias("change")), "current_ratings"
    )
    log.info("pairs by change: %s", {r["change"]: r["count"] for r in out.groupBy("change").count().collect()})
    return out.drop("change")


def extend_holdout(spark: SparkSession, base: str) -> DataFrame:
    """The warm hold-out with a later delivery added; no old row changes its label.

    In each rating stratum of the old rows a tenth of the new rows is drawn.  A
    drawn row is held out if its user and its movie occur in an old training row or in a
    new row that was not drawn.  The labelled rows and the strata are written, which is all that
    the next delivery needs.
    """
    old = materialize(warm_holdout_split(rated_rows(spark, base)), "holdout_so_far")
    breaks, n_old = strata_breaks(old)
    lines, _ = ingest_ratings_to(spark, base, work_path(spark, "delivered_ratings"))
    new = lines.select("line_no", "user_id", "movie_id", "rating", "ts")
    drawn = materialize(draw_stratified(new, salt=DELIVERY_SALT, flag="drawn", breaks=breaks if n_old else None), "drawn")
    training = old.where(F.col("split") == "train").select("user_id", "movie_id")
    training = training.unionByName(drawn.where(~F.col("drawn")).select("user_id", "movie_id"))
    held = drawn.where("drawn")
    for key in ("user_id", "movie_id"):
        known = materialize(training.select(key).distinct().withColumn(f"{key}_known", F.lit(True)), f"known_{key}")
        held = held.join(known, key, "left")
    warm = F.col("user_id_known") & F.col("movie_id_known")
    held = held.withColumn("split", F.when(warm, "validation").otherwise("train"))
    columns = ["line_no", "user_id", "movie_id", "rating", "ts", "split"]
    rows = old.withColumn("line_no", F.lit(None).cast("long")).select(*columns)
    rows = rows.unionByName(drawn.where(~F.col("drawn")).withColumn("split", F.lit("train")).select(*columns))
    out = materialize(rows.unionByName(held.select(*columns)), "extended_holdout", "split")
    spark.createDataFrame([(breaks,)], "breaks array<double>").write.parquet(work_path(spark, "holdout_strata"))
    return out.select(*columns)
