"""Movie and user effects kept up to date while a delivery of rating lines arrives as a stream.

What is kept is the sum and the number of the ratings of each user and movie.  These
add up, so a portion of new lines is merged without the rows before it, and the effects
follow from the sums exactly as a fit from scratch would find them.

Every portion writes its sums and effects to a folder of its own and then notes
that folder in a small table.  A portion that is tried again starts from the sums of the
portion before it, so each line counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.joins import ensure_parallelism, sized_broadcast
from cinerank.plans.modeling import rated_rows
from cinerank.session import materialize, path_exists, table_version
from cinerank.sources.text import rating_line_fields
from cinerank.streaming.ratings import _line_stream, _resume

PENALTY = 4.75
_NOTES = "portion long, folder string"


def pair_totals(rows: DataFrame) -> DataFrame:
    """(user_id, movie_id, s, n): sum and number of the ratings of each user and movie."""
    return rows.groupBy("user_id", "movie_id").agg(F.sum("rating").alias("s"), F.count("*").alias("n"))


def effects_of(totals: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(feature, id, expected, n): the mean, then the mean plus the effect of each movie and each user."""
    whole = totals.agg(F.sum("s") / F.sum("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    mu = F.lit(whole[0]).cast("double")
    movies = totals.groupBy("movie_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    effect = (F.col("s") - mu * F.col("n")) / (F.col("n") + penalty)
    movies = materialize(movies.select("movie_id", (mu + effect).alias("expected"), "n"), "movie_effects")
    known = movies.select("movie_id", "expected")
    users = totals.join(sized_broadcast(known), "movie_id").groupBy("user_id").agg(
        F.sum(F.col("s") - F.col("n") * F.col("expected")).alias("r"), F.sum("n").alias("n")
    )
    users = users.select(F.lit("user_id").alias("feature"), F.col("user_id").alias("id"), (mu + F.col("r") / (F.col("n") + penalty)).alias("expected"), "n")
    rows = users.unionByName(movies.select(F.lit("movie_id").alias("feature"), F.col("movie_id").alias("id"), "expected", "n"))
    mean = totals.sparkSession.range(1).select(
        F.lit("mu").alias("feature"), F.lit(None).cast("long").alias("id"), mu.alias("expected"), F.lit(whole[1]).cast("long").alias("n")
    )
    return rows.unionByName(mean)


def _latest(spark: SparkSession, sink: str, before: int | None = None) -> str:
    """The folder of the last portion, or of the last one before ``before``."""
    notes = spark.read.schema(_NOTES).parquet(f"{sink}/portions")
    notes = notes if before is None else notes.where(F.col("portion") < before)
    return notes.agg(F.max_by("folder", "portion")).first()[0]


def _save(totals: DataFrame, portion: int, sink: str) -> None:
    spark = totals.sparkSession
    folder = f"{sink}/states/{uuid.uuid4().hex}"
    totals.write.parquet(f"{folder}/totals")
    effects_of(spark.read.schema(totals.schema).parquet(f"{folder}/totals")).write.parquet(f"{folder}/effects")
    spark.createDataFrame([(portion, folder)], _NOTES).coalesce(1).write.mode("append").parquet(f"{sink}/portions")


def add_portion(lines: DataFrame, portion: int, sink: str) -> None:
    """Merge the valid ones of some rating lines into the sums before ``portion``, and save the effects."""
    spark = lines.sparkSession
    new = pair_totals(rating_line_fields(ensure_parallelism(lines)).where("_valid"))
    old = spark.read.schema(new.schema).parquet(f"{_latest(spark, sink, portion)}/totals")
    both = old.unionByName(new).groupBy("user_id", "movie_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    _save(both, portion, sink)


def run_effects_stream(
    spark: SparkSession, history: DataFrame, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Add every line file under ``source`` to the ratings of ``history`` and stop (resumes from ``checkpoint``).

    ``history`` is read only when ``sink`` has no effects yet.
    """
    if not path_exists(spark, f"{sink}/portions"):
        _save(pair_totals(history), -1, sink)
    stream = _line_stream(spark, source, files_per_batch).writeStream
    stream = stream.foreachBatch(lambda lines, portion: add_portion(lines, portion, sink))
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_effects(spark: SparkSession, sink: str) -> DataFrame:
    """The effects after the last portion: feature, id, expected, n."""
    return spark.read.parquet(f"{_latest(spark, sink)}/effects").select("feature", "id", "expected", "n")


def effects_stream(spark: SparkSession, base: str) -> DataFrame:
    """Expected rating per movie and per user over the rating history and the lines delivered since.

    A later run goes on where the last one stopped.  It starts again when the history
    or a file already read has changed.
    """

    def run(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
        run_effects_stream(spark, rated_rows(spark, base), source, sink, checkpoint)

    name = f"effects_stream-{table_version(spark, base, ('ratings',))[:16]}"
    return current_effects(spark, _resume(spark, name, base, run))
