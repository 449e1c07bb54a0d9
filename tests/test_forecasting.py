"""Neighbour residuals, term effects and streamed effects against plain versions.  All rows here are made up."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from cinerank.operators.term_effects import fit_term_effects, movie_terms
from cinerank.sources import LINES_SCHEMA
from cinerank.streaming.effects import add_portion, current_effects, run_effects_stream


def test_terms_ignore_order_repeats_and_empty_tags(spark):
    rows = [(1999, "B|A"), (1999, "A||B|A"), (None, "A"), (None, ""), (2001, None)]
    terms = spark.createDataFrame(rows, "y int, g string").select(movie_terms(F.col("y"), F.col("g")).alias("t"))
    both = ["year:1999", "tag:A", "tag:B", "pair:A|B"]
    assert [r.t for r in terms.collect()] == [both, both, ["tag:A"], [], ["year:2001"]]


def test_term_effects_match_rows_solved_by_least_squares(spark):
    rng = np.random.default_rng(6)
    names = [f"t{i}" for i in range(9)]
    design, values, items = [], [], []
    for _ in range(40):
        has = rng.random(9) < 0.4
        ratings = rng.normal(size=rng.integers(1, 6))
        design += [has.astype(float)] * len(ratings)
        values += list(ratings)
        items.append((len(ratings), float(ratings.sum()), [n for n, h in zip(names, has) if h]))
    # The penalty is a row per term that asks for an effect of zero.
    a, b = np.vstack([*design, np.sqrt(4.75) * np.eye(9)]), np.concatenate([values, np.zeros(9)])
    want = np.linalg.lstsq(a, b, rcond=None)[0]
    schema = "n long, s double, terms array<string>"
    got = {r.term: r.effect for r in fit_term_effects(spark.createDataFrame(items, schema)).collect()}
    np.testing.assert_allclose([got[n] for n in names], want, atol=1e-9)
    assert fit_term_effects(spark.createDataFrame([], schema)).count() == 0


def test_streamed_effects_do_not_depend_on_portions_or_restarts(spark):
    history = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.5), (2, 10, 5.0), (2, 10, 5.0)], "user_id long, movie_id long, rating double")
    first = ["1::10::3::5", "bad", "3::12::0.5::6", "3::12::0.5::6"]
    second = ["2::11::4.5::7", "4::10::1::8\r", ""]
    results = []
    for deliveries in ([first, second], [second, first], [first + second]):
        root = tempfile.mkdtemp(prefix="effects-")
        for values in deliveries:
            lines = spark.createDataFrame(list(enumerate(values)), LINES_SCHEMA)
            lines.coalesce(1).write.mode("append").parquet(f"{root}/in")
            run_effects_stream(spark, history, f"{root}/in", f"{root}/out", f"{root}/checkpoint")
        # As after a stop between saving a portion and noting that it was read.
        add_portion(lines, len(deliveries) - 1, f"{root}/out")
        rows = current_effects(spark, f"{root}/out").collect()
        results.append({(r.feature, r.id): (round(r.expected, 9), r.n) for r in rows})
    assert results[0] == results[1] == results[2]
    assert results[0]["mu", None] == (round(26 / 9, 9), 9)
