"""Streaming ingestion resumes exactly once after a stop."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cinerank.sources import LINES_SCHEMA, parse_rating_lines
from cinerank.streaming.ratings import (
    current_movie_stats,
    ingest_batch,
    ingest_ratings_stream,
    movie_stats_stream,
    read_stream_results,
    run_movie_stats_stream,
    run_rating_ingest_stream,
)


def delivery(spark, folder, start, values):
    rows = [(start + i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return rows


# Made-up rating lines, some invalid on purpose.
FIRST = ["1::10::4::100", "1::11::3.5::101", "bad line", "2::10::5::102\r", ""]
SECOND = ["3::10::2::103", "3::12::9::104", "4::12::1.5::105", "4::12::1.5::105"]


def test_ingest_stream_restart_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    source, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    rows = delivery(spark, source, 1, FIRST)
    run_rating_ingest_stream(spark, source, sink, ckpt, files_per_batch=1)
    rows += delivery(spark, source, 100, SECOND)
    run_rating_ingest_stream(spark, source, sink, ckpt, files_per_batch=1)
    run_rating_ingest_stream(spark, source, sink, ckpt, files_per_batch=1)
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    good, bad = parse_rating_lines(lines)
    assert sorted(map(tuple, read_stream_results(spark, sink).collect())) == sorted(map(tuple, good.collect()))
    assert sorted(map(tuple, read_stream_results(spark, sink, "quarantine").collect())) == sorted(
        map(tuple, bad.collect())
    )


def test_replayed_batch_overwrites_its_own_output(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame([(1, "1::10::4::100"), (2, "x")], LINES_SCHEMA)
    ingest_batch(batch, 0, root)
    ingest_batch(batch, 0, root)
    assert read_stream_results(spark, root).count() == 1
    assert read_stream_results(spark, root, "quarantine").count() == 1


def test_movie_stats_stream_counts_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="stats-")
    source, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    delivery(spark, source, 1, FIRST)
    run_movie_stats_stream(spark, source, sink, ckpt, files_per_batch=1)
    delivery(spark, source, 100, SECOND)
    run_movie_stats_stream(spark, source, sink, ckpt, files_per_batch=1)
    got = {r["movie_id"]: (r["avg"], r["n"]) for r in current_movie_stats(spark, sink).collect()}
    assert got == {10: ((4 + 5 + 2) / 3, 3), 11: (3.5, 1), 12: (1.5, 2)}
    assert os.path.isdir(ckpt)


def test_streams_start_again_when_a_file_they_read_changed(spark):
    root = tempfile.mkdtemp(prefix="rewritten-")
    table = f"{root}/rating_lines.parquet"

    def users_and_ratings():
        return sorted(r["user_id"] for r in ingest_ratings_stream(spark, root).collect()), sum(r["n"] for r in movie_stats_stream(spark, root).collect())

    delivery(spark, table, 1, FIRST)
    assert users_and_ratings() == ([1, 1, 2], 3)
    delivery(spark, table, 100, SECOND)
    assert users_and_ratings() == ([1, 1, 2, 3, 4, 4], 6)
    spark.createDataFrame([(1, "7::10::4::100")], LINES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(table)
    assert users_and_ratings() == ([7], 1)
    # The same file name with other rows.
    file = next(f"{table}/{name}" for name in os.listdir(table) if name.startswith("part-"))
    pq.write_table(pa.table({"line_no": [1, 2], "value": ["8::10::4::100", "9::10::4::100"]}), file)
    os.path.exists(crc := f"{table}/.{os.path.basename(file)}.crc") and os.remove(crc)
    assert users_and_ratings() == ([8, 9], 2)
