"""Tables that grow, come in several files or hold unusual values."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cinerank.functions import epoch_to_date
from cinerank.plans import exploration, ingestion, modeling
from cinerank.streaming import ingest_ratings_stream, movie_stats_stream


@pytest.fixture
def tables(data_root, tmp_path):
    """A copy of the smallest tables that a test may add rows to."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("ratings", "movies", "rating_lines", "movie_lines"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def as_folder(spark, tables, name, files=3):
    """A copy of the tables in which one of them is a folder of part files."""
    out = f"{tables}-parts"
    os.makedirs(out, exist_ok=True)
    spark.read.parquet(f"{tables}/{name}.parquet").repartition(files).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_read_a_file_and_a_folder_and_resume(spark, tables):
    want = rows(ingestion.ingest_ratings(spark, tables))
    assert rows(ingest_ratings_stream(spark, tables)) == want
    parts = as_folder(spark, tables, "rating_lines")
    assert rows(ingest_ratings_stream(spark, parts)) == want
    totals = movie_stats_stream(spark, parts).agg(F.sum("n")).first()[0]
    assert totals == len(want)
    # A later delivery: only its lines are read, and nothing twice.
    more = spark.createDataFrame([(10**9, "1::2::3.5::100")], "line_no long, value string")
    more.write.mode("append").parquet(f"{parts}/rating_lines.parquet")
    assert rows(ingest_ratings_stream(spark, parts)) == rows(ingestion.ingest_ratings(spark, parts))
    assert movie_stats_stream(spark, parts).agg(F.sum("n")).first()[0] == totals + 1


def test_appended_ratings_reach_the_model_input(spark, tables):
    parts = as_folder(spark, tables, "ratings", 1)
    shutil.copyfile(f"{tables}/movies.parquet", f"{parts}/movies.parquet")
    before = modeling.three_way_split(spark, parts).count()
    more = spark.createDataFrame([(7, 3159, 4.0, 10**9), (8, 3159, 3.0, 10**9)], "user_id long, movie_id long, rating double, ts long")
    more.write.mode("append").parquet(f"{parts}/ratings.parquet")
    assert modeling.three_way_split(spark, parts).count() == before + 2


def test_ratings_without_a_movie_are_no_pair(spark, tmp_path):
    ratings = [(1, None, 3.0, 1), (1, None, 4.0, 2), (1, 5, 3.0, 1), (1, 5, 5.0, 2)]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, ts long").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    assert exploration.rerate_audit(spark, str(tmp_path)).first().asDict() == {
        "pairs": 1, "rows": 2, "changed": 1, "mean_spread": 2.0,
    }


def test_seconds_beyond_any_date_have_none(spark):
    dates = spark.createDataFrame([(10**15,), (0,)], "ts long").select(epoch_to_date("ts").cast("string"))
    assert [r[0] for r in dates.collect()] == [None, "1970-01-01"]
