"""Streaming ingestion of rating lines and a running per-movie profile.

Both jobs keep their progress in a checkpoint folder.  Output is written per
micro-batch into a folder named by the batch id, replacing whatever a failed
earlier attempt of the same batch left there; Spark replays an uncommitted
batch with the same id and the same input, so after a stop and restart every
line lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import path_exists, stream_path, table_files
from cinerank.sources import LINES_SCHEMA
from cinerank.operators.joins import ensure_parallelism
from cinerank.sources.text import rating_line_fields, split_rating_fields

_FILES = "start int, path string, size long, modified long"


def _line_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def ingest_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Write one micro-batch: valid rows to ``sink/rows``, rejected lines to ``sink/quarantine``."""
    typed = rating_line_fields(ensure_parallelism(batch)).persist()
    try:
        good, bad = split_rating_fields(typed)
        good.write.mode("overwrite").parquet(f"{sink}/rows/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
    finally:
        typed.unpersist()


def run_rating_ingest_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every line file available under ``source`` and stop (resumes from ``checkpoint``)."""
    lines = _line_stream(spark, source, files_per_batch)
    query = (
        lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_results(spark: SparkSession, sink: str, part: str = "rows") -> DataFrame:
    """Everything a rating ingest stream has written to ``sink`` (``rows`` or ``quarantine``)."""
    return spark.read.parquet(f"{sink}/{part}").drop("batch_id")


def stats_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Write the per-movie totals that changed in one micro-batch."""
    batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def run_movie_stats_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep per-movie sum and count of valid ratings up to date; state lives in the checkpoint.

    The aggregate emits, per batch, only the movies whose totals changed
    (update mode); the state store holds one row per movie.
    """
    lines = _line_stream(spark, source, files_per_batch)
    valid = rating_line_fields(lines).where("_valid")
    totals = valid.groupBy("movie_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: stats_batch(df, bid, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_movie_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Latest totals per movie across the written batches: movie_id, avg, n."""
    written = spark.read.parquet(sink)
    latest = written.groupBy("movie_id").agg(F.max_by(F.struct("s", "n"), F.col("batch_id")).alias("t"))
    return latest.select("movie_id", (F.col("t.s") / F.col("t.n")).alias("avg"), F.col("t.n").alias("n"))


def _delivery(base: str) -> str:
    """The rating lines of ``base`` for a stream, whether they are one file or a folder of part files.

    A stream takes a folder or a pattern, not a single file; this pattern has the table as its only match.
    """
    return f"{base.rstrip('/')}/rating_lines.parque[t]"


def _data_files(spark: SparkSession, base: str) -> set[tuple[str, int, int]]:
    """Path, size and modification time of the files that a stream over ``base`` reads."""
    files = table_files(spark, f"{base.rstrip('/')}/rating_lines.parquet")
    return {file for file in files if not file[0].rsplit("/", 1)[1].startswith(("_", "."))}


def _resume(spark: SparkSession, name: str, base: str, run: Callable[[SparkSession, str, str, str], None]) -> str:
    """Run a stream over ``base`` from where it last stopped; returns the folder of its output.

    Spark knows the files it has read by path only.  When one of them has
    changed or vanished, the stream starts again with a new output and checkpoint.
    """
    root = stream_path(spark, name, base)
    record = f"{root}/files"
    rows = spark.read.schema(_FILES).parquet(record).collect() if path_exists(spark, record) else []
    start = max((row["start"] for row in rows), default=0)
    read = {(row["path"], row["size"], row["modified"]) for row in rows if row["start"] == start}
    files = _data_files(spark, base)
    if read - files:
        start, read = start + 1, set()

    def note(new: set[tuple[str, int, int]]) -> None:
        if new:
            spark.createDataFrame([(start, *file) for file in sorted(new)], _FILES).coalesce(1).write.mode("append").parquet(record)

    # Noted before they are read, so that a change after a failed run is seen; files that came meanwhile follow.
    note(files - read)
    run(spark, _delivery(base), f"{root}/{start}/out", f"{root}/{start}/checkpoint")
    paths = {file[0] for file in files}
    note({file for file in _data_files(spark, base) if file[0] not in paths})
    return f"{root}/{start}/out"


def ingest_ratings_stream(spark: SparkSession, base: str) -> DataFrame:
    """The rating lines of ``base`` read as a stream into a table and a quarantine.

    Output and progress of one input keep their place under the checkpoint
    folder, so a later run goes on where the last one stopped.  Deliveries add
    files; files already read are not read again, unless one of them changed or vanished.
    """
    sink = _resume(spark, "rating_stream", base, run_rating_ingest_stream)
    return read_stream_results(spark, sink).select("line_no", "user_id", "movie_id", "rating", "ts")


def movie_stats_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie mean rating and count kept up to date from the rating lines of ``base``; resumes like the ingest."""
    return current_movie_stats(spark, _resume(spark, "movie_stats_stream", base, run_movie_stats_stream))
