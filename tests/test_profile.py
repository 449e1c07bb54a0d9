"""Profiles against brute-force versions on small rows that include odd cases."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cinerank.operators.profile import effect_histogram, marginal_effects, tag_stats, tenure_day_stats


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [("a", str(i), float(x), 1) for i, x in enumerate(rng.normal(0, 1, 200))]
    rows += [("b", str(i), 0.25, 1) for i in range(5)]  # zero width
    rows += [("c", "x", -0.3, 1), ("c", "y", 0.9, 1)]
    df = spark.createDataFrame(rows, "feature string, level string, effect double, n bigint")
    got = {(r["feature"], r["bin"]): (r["centre"], r["count"]) for r in effect_histogram(df, {"c": 10}, 15).collect()}
    want = defaultdict(int)
    centres = {}
    for f in ("a", "b", "c"):
        xs = [r[2] for r in rows if r[0] == f]
        bins = 10 if f == "c" else 15
        w = (max(xs) - min(xs)) / (bins - 1)
        for x in xs:
            b = 0 if w == 0 else math.ceil(x / w - 0.5)
            want[(f, b)] += 1
            centres[(f, b)] = min(xs) if w == 0 else b * w
    assert set(got) == set(want)
    for k, (c, n) in got.items():
        assert n == want[k] and c == pytest.approx(centres[k])


def test_marginal_effects_each_feature_alone(spark):
    rows = [(1, 10, 4.0, None), (1, 11, 2.0, "x"), (2, 10, 5.0, "x"), (2, 10, 5.0, "x"), (3, None, 1.0, None)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, g string")
    mu = sum(r[2] for r in rows) / len(rows)
    got = {(r["feature"], r["level"]): (r["effect"], r["n"]) for r in marginal_effects(df, ["movie_id", "g"], mu).collect()}
    assert got[("movie_id", "10")] == (pytest.approx((4 + 5 + 5) / 3 - mu), 3)
    assert got[("movie_id", None)] == (pytest.approx(1 - mu), 1)
    assert got[("g", None)] == (pytest.approx((4 + 1) / 2 - mu), 2)
    assert sum(n for (f, _), (_, n) in got.items() if f == "g") == len(rows)


def test_tag_counts_add_up(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (1, 2, 3.0, 0), (2, 2, 5.0, 0), (3, 3, 2.0, 0), (3, 4, 1.0, 0), (4, None, 3.0, 0), (5, 1, None, 0)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    movies = spark.createDataFrame(
        [(1, "A", "Drama|Comedy"), (2, "B", "Drama"), (3, "C", "A||B"), (5, "E", "Drama|Drama")],
        "movie_id bigint, title string, genres string",
    )
    got = {r["genre"]: (r["avg"], r["n"], r["movies"]) for r in tag_stats(ratings, movies).collect()}
    assert got["Drama"] == (pytest.approx(4.0), 3, 2)
    assert got[""] == (2.0, 1, 1)
    assert got[None] == (pytest.approx(2.0), 2, 1)
    # tags per rated row: 2 (movie 1), 1, 1 (movie 2), 3 (movie 3), 1 (unknown movie 4), 1 (no movie)
    assert sum(n for _, n, _ in got.values()) == 2 + 1 + 1 + 3 + 1 + 1


def test_tenure_days_from_first_dated_rating(spark):
    day = 86400
    rows = [(1, 1, 4.0, 10 * day), (1, 2, 2.0, 12 * day + 5), (1, 3, 3.0, None), (2, 1, 5.0, 12 * day), (2, 2, None, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    got = {r["days_since_first"]: (r["avg"], r["n"]) for r in tenure_day_stats(df).collect()}
    assert got == {0: (4.5, 2), 2: (2.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_summary_is_within_two_percent(spark, data_root, folder):
    import os

    from cinerank.plans import exploration

    base = os.path.join(data_root, folder)
    exact = exploration.dataset_summary(spark, base).first()
    approx = exploration.approx_dataset_summary(spark, base).first()
    for col in ("users", "movies"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col], col
    assert approx["n"] == exact["n"] and approx["avg"] == pytest.approx(exact["avg"], rel=1e-12)
