"""Hold-out sets: exact quotas, repeatable labels, warm hold-outs, no row lost."""

import hashlib
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinerank.operators.splits import draw_stratified, nested_warm_splits, stratified_split, three_way_split, warm_holdout_split
from cinerank.plans.modeling import feature_rows


def small_ratings(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        u = int(rng.integers(1, 120))
        m = int(rng.integers(1, 80))
        r = float(rng.choice([0.5, 1, 2, 3, 3.5, 4, 4, 4.5, 5, 5]))
        ts = int(rng.integers(8e8, 1.7e9)) if rng.random() > 0.01 else None
        rows.append((u, m, r, ts))
    rows += rows[:40]  # exact repeats
    rows += [(999, 1, 4.0, 1), (998, 2, 3.0, 2)]  # users with a single rating
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")


def brute_force_draw(rows, p, salt):
    """Global sort by the salted md5 per stratum, in plain Python."""
    values = np.array([r[2] for r in rows])
    q = np.percentile(values, [25, 50, 75])
    breaks = sorted({values.min(), *q, values.max()})[1:-1]
    def stratum(v):
        return sum(v > b for b in breaks)
    keyed = []
    for r in rows:
        # NULL fields are skipped, as concat_ws does; ratings print as Python floats do (4.0, 0.5).
        parts = [salt, str(r[0]), str(r[1])] + ([str(r[3])] if r[3] is not None else []) + [repr(float(r[2]))]
        keyed.append((stratum(r[2]), hashlib.md5("|".join(parts).encode()).hexdigest(), r))
    drawn = Counter()
    by_s = {}
    for s, h, r in keyed:
        by_s.setdefault(s, []).append((h, r))
    for s, items in by_s.items():
        items.sort(key=lambda t: t[0])
        for h, r in items[: math.ceil(p * len(items))]:
            drawn[r] += 1
    return drawn


def test_draw_matches_brute_force_and_quota(spark):
    df = small_ratings(spark)
    rows = [tuple(r) for r in df.collect()]
    drawn = draw_stratified(df, 0.1, "1:outer")
    got = Counter(tuple(r[:4]) for r in drawn.where("_cand").select("user_id", "movie_id", "rating", "ts").collect())
    assert got == brute_force_draw(rows, 0.1, "1:outer")
    assert drawn.count() == len(rows)


def test_labels_do_not_depend_on_partitioning(spark):
    df = small_ratings(spark)
    a = stratified_split(df.repartition(1)).groupBy("split").count().collect()
    b = stratified_split(df.repartition(13, "movie_id")).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    la = Counter(tuple(r) for r in stratified_split(df.repartition(1)).collect())
    lb = Counter(tuple(r) for r in stratified_split(df.repartition(13, "movie_id")).collect())
    assert la == lb


def test_warm_holdout_laws(spark):
    df = small_ratings(spark)
    out = warm_holdout_split(df)
    assert out.count() == df.count()
    train = out.where(F.col("split") == "train")
    val = out.where(F.col("split") == "validation")
    assert val.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    # A user's only rating can never be held out.
    assert val.where(F.col("user_id").isin(998, 999)).count() == 0
    drawn = draw_stratified(df).where("_cand").count()
    assert 0 < val.count() <= drawn
    key = ["user_id", "movie_id", "rating", "ts"]
    assert Counter(tuple(r) for r in out.select(*key).collect()) == Counter(tuple(r) for r in df.select(*key).collect())


def test_three_way_laws(spark):
    df = small_ratings(spark)
    out = three_way_split(df)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sum(counts.values()) == df.count()
    assert set(counts) == {"train", "test", "validation"}
    train = out.where(F.col("split") == "train")
    test = out.where(F.col("split") == "test")
    seen = out.where(F.col("split") != "validation")
    val = out.where(F.col("split") == "validation")
    for col in ("user_id", "movie_id"):
        assert test.join(train.select(col).distinct(), col, "left_anti").count() == 0
        assert val.join(seen.select(col).distinct(), col, "left_anti").count() == 0
    again = three_way_split(df)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in out.collect())


def test_quota_splits_exact_copies(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 5)] * 10, "user_id long, movie_id long, rating double, ts long")
    assert draw_stratified(df, 0.25).where("_cand").count() == 3


def test_labelled_rows_stay_in_buckets_by_user(spark):
    """Grouping labelled rows by user moves no rows, however many there are."""
    plan = nested_warm_splits(small_ratings(spark), buckets=4).groupBy("user_id").count()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 4 out of 4" in text
    assert "Exchange hashpartitioning" not in text


def test_features_join_texts_last(spark, tmp_path):
    """The join by user comes before the one that adds titles and genres, so it moves narrow rows."""
    small_ratings(spark).write.parquet(f"{tmp_path}/ratings.parquet")
    movies = [(1, "One (1999)", "Drama")]
    spark.createDataFrame(movies, "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    plan = feature_rows(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert ["movie_id" in line for line in joins] == [True, False]
