"""The joint fit, the error intervals and later deliveries, against dense solutions and plain draws on made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerank.plans import deliveries, modeling


def test_a_delivery_moves_no_old_row(spark, data_root):
    base = f"{data_root}/odd"
    keys = ["user_id", "movie_id", "rating", "ts", "split"]
    rows = deliveries.extend_holdout(spark, base)
    old = modeling.warm_holdout_split(spark, base).select(*keys)
    kept = rows.where("line_no IS NULL").select(*keys)
    assert kept.exceptAll(old).isEmpty() and old.exceptAll(kept).isEmpty()
    new = rows.where("line_no IS NOT NULL").toPandas()
    assert new.line_no.is_unique and 0 < (new.split == "validation").mean() < 0.11
    for key in ("user_id", "movie_id"):
        held, train = (rows.where(F.col("split") == s).select(key) for s in ("validation", "train"))
        assert held.join(train, key, "left_anti").isEmpty()
