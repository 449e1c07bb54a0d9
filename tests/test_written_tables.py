"""Large written tables keep to what their readers need, and repeat texts along their order."""

import glob
import random

import pytest

from cinerank.plans.modeling import model_input, warm_holdout_split


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("ratings"))
    pick = random.Random(5)
    rows = [(u, pick.randrange(1, 30), pick.randrange(1, 11) / 2, 10**9 + pick.randrange(10**8)) for u in range(60) for _ in range(12)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").write.parquet(f"{base}/ratings.parquet")
    movies = [(m, f"Movie {m} ({1980 + m})", "Drama|War") for m in range(1, 30)]
    spark.createDataFrame(movies, "movie_id long, title string, genres string").write.parquet(f"{base}/movies.parquet")
    return base


@pytest.mark.parametrize("job", [model_input, warm_holdout_split])
def test_labelled_rows_lie_by_movie_in_each_file(spark, tables, job):
    files = job(spark, tables).inputFiles()
    assert files
    for file in files:
        movies = [r["movie_id"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert movies == sorted(movies), file
