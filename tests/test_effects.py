"""The staged effects model on a case small enough to check by hand, and its laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.functions import rmse
from cinerank.operators.effects import (
    SMALL_STAGES,
    EffectsModel,
    fit_movie_user,
    fit_small_stages,
    global_mean,
    lambda_sweep,
    pick_best_lambda,
)

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 3.5), (3, 30, 0.5)]
TEST = [(1, 30, 1.0), (2, 20, 3.5), (3, 10, 4.5)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def scored(spark, totals, lam, with_user=True):
    t = totals.attach(frame(spark, TEST))
    pred = F.lit(totals.mu) + totals.b_movie(lam) + (totals.b_user(lam) if with_user else F.lit(0.0))
    rows = t.select("user_id", pred.alias("p"), "rating").orderBy("user_id").collect()
    err = t.agg(rmse(pred, F.col("rating"))).first()[0]
    return [r["p"] for r in rows], err


def test_hand_computed_models(spark):
    train = frame(spark, TRAIN)
    mu = global_mean(train)
    assert mu == 3.0
    totals = fit_movie_user(train, mu, [0.0, 2.0])
    b_movie = {r["movie_id"]: r["s_m"] / r["n_m"] for r in totals.movies.collect()}
    assert b_movie == pytest.approx({10: 1.5, 20: 0.25, 30: -1.75})
    preds, err = scored(spark, totals, 0.0, with_user=False)
    assert preds == pytest.approx([1.25, 3.25, 4.5]) and err == pytest.approx(0.204124, abs=1e-6)
    preds, err = scored(spark, totals, 0.0)
    assert preds == pytest.approx([1.375, 3.375, 4.25]) and err == pytest.approx(0.270031, abs=1e-6)
    preds, err = scored(spark, totals, 2.0)
    assert preds == pytest.approx([2.40625, 3.15625, 3.4375]) and err == pytest.approx(1.036759, abs=1e-6)
    mean_err = frame(spark, TEST).agg(rmse(F.lit(mu), F.col("rating"))).first()[0]
    assert mean_err == pytest.approx(1.471960, abs=1e-6)


def test_fused_sweep_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 40)), int(rng.integers(1, 30)), float(rng.integers(1, 11)) / 2) for _ in range(800)]
    train, test = frame(spark, rows[:650]), frame(spark, rows[650:])
    mu = global_mean(train)
    lambdas = [1.0, 2.5, 4.75]
    fused = {r["lambda"]: r["rmse"] for r in lambda_sweep(fit_movie_user(train, mu, lambdas), test, lambdas).collect()}
    for lam in lambdas:
        alone = fit_movie_user(train, mu, [lam])
        pred = F.lit(mu) + alone.b_movie(lam) + alone.b_user(lam)
        err = alone.attach(test).agg(rmse(pred, F.col("rating"))).first()[0]
        assert fused[lam] == pytest.approx(err, rel=1e-12)


def test_best_lambda_ties_and_nulls():
    assert pick_best_lambda([(1.0, 0.9), (1.25, 0.8), (1.5, 0.8 + 1e-15), (1.75, None)]) == (1.25, 0.8)
    assert pick_best_lambda([(1.0, None), (2.0, 0.5)]) == (2.0, 0.5)


def test_plain_mean_stages_leave_zero_residual_per_level(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(600):
        year = None if rng.random() < 0.05 else int(rng.integers(1990, 1995))
        rows.append(
            (int(rng.integers(1, 30)), int(rng.integers(1, 20)), float(rng.integers(1, 11)) / 2, year,
             int(rng.integers(0, 4)), int(rng.integers(0, 3)), None if rng.random() < 0.1 else int(rng.integers(0, 5)),
             str(rng.choice(["A", "B|C", "D"])))
        )
    schema = ("user_id bigint, movie_id bigint, rating double, release_year int, age_rated int, "
              "week_rated int, weeks_since_first int, genres string")
    train = spark.createDataFrame(rows, schema)
    mu = global_mean(train)
    model = fit_small_stages(EffectsModel(mu, 2.0, fit_movie_user(train, mu, [2.0])), train)
    attached = model.attach(train)
    residual = F.col("rating") - model.baseline()
    # The last stage (genres) is fitted on everything before it, so its residual sums to 0 per level.
    per_level = attached.groupBy("genres").agg(F.sum(residual).alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in per_level)
    # NULL is a level with its own effect.
    tenure = {r["weeks_since_first"]: r["b_tenure"] for r in model.small[3][2].collect()}
    assert None in tenure
    assert [f for f, _, _ in model.small] == [f for f, _ in SMALL_STAGES]
    unseen = spark.createDataFrame([(1000, 1000, 3.0, 1800, 99, 99, 99, "Z")], schema)
    p = model.predict(unseen, keep=["user_id"], clamped=False).first()["prediction"]
    assert p == pytest.approx(mu)
    assert model.predict(unseen, keep=["user_id"]).first()["prediction"] == pytest.approx(min(5.0, max(0.5, mu)))
