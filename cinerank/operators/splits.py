"""Reproducible stratified hold-out sets.

Strata cut the rating at its distinct quartiles (right-closed, the lowest
value in the first stratum).  Each stratum gives exactly ``ceil(p * rows)``
rows: those with the smallest keys ``md5(salt|user|movie|ts|rating)``.  The
key depends only on the row and the salt, so labels repeat across runs and
partitionings (and can be recomputed by any engine with md5).

The exact quota never sorts or writes all rows.  Rows are counted per stratum
and key prefix (a partial aggregate), running totals over that small table
locate the one prefix per stratum where the quota ends, and only the rows of
that prefix are ranked, to find the last key that is drawn.

Warm splits write the drawn rows in buckets by user, so that everything after
them that goes by user (known users, first dates, effects) moves no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize, materialize_buckets

HOLDOUT_FRACTION = 0.1
OUTER_SALT = "1:outer"
INNER_SALT = "1:inner"
# Hex digits of the key that rows are counted by: few counts, and one row in thousands left to rank.
PREFIX_DIGITS = 3
# Rows that one bucket of a table clustered by user should hold, and below which splitting it is not worth a task.
BUCKET_ROWS, SMALL_BUCKET_ROWS = 1_000_000, 50_000


def strata_breaks(df: DataFrame, col: str = "rating") -> tuple[list[float], int]:
    """Inner cut points between strata (the distinct quartiles strictly inside [min, max]) and the row count.

    One aggregate pass; the exact percentile keeps one counter per distinct
    rating value, so its buffer stays small however many rows there are.
    """
    row = df.agg(
        F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row is None or row["lo"] is None:
        return [], int(row["n"]) if row is not None else 0
    breaks = sorted({row["lo"], *row["q"], row["hi"]})
    return breaks[1:-1], int(row["n"])


def stratum_of(col: Column, inner: list[float]) -> Column:
    """0-based stratum: how many inner cut points lie strictly below the value."""
    expr: Column = F.lit(0)
    for b in inner:
        expr = expr + F.when(col > F.lit(b), 1).otherwise(0)
    return expr


def draw_key(salt: str) -> Column:
    """Hex md5 of the salted row; orders rows for the seeded draw."""
    parts = [F.lit(salt)] + [F.col(c).cast("string") for c in ("user_id", "movie_id", "ts", "rating")]
    return F.md5(F.concat_ws("|", *parts))


def user_buckets(rows: DataFrame) -> int:
    """How many buckets by user suit a table with as many rows as ``rows``."""
    n = rows.count()
    return max(1, n // BUCKET_ROWS, min(rows.sparkSession.sparkContext.defaultParallelism, n // SMALL_BUCKET_ROWS))


def draw_stratified(
    df: DataFrame,
    p: float = HOLDOUT_FRACTION,
    salt: str = OUTER_SALT,
    flag: str = "_cand",
    breaks: list[float] | None = None,
    among: Column | None = None,
) -> DataFrame:
    """``df`` with boolean column ``flag``: exactly ``ceil(p * n)`` rows per rating stratum are True.

    ``breaks`` are the inner cut points between strata, by default those of
    ``df``.  Rows that do not meet ``among`` count for nothing and are not drawn.

    ``df`` needs user_id, movie_id, rating and ts, with no NULL rating.  The
    flag is a comparison of each row's key with the last one drawn in its
    stratum; only where that key has more rows than the quota are they numbered.
    """
    among = F.lit(True) if among is None else among
    inner = strata_breaks(df.where(among))[0] if breaks is None else breaks
    keyed = df.withColumn("_h", draw_key(salt)).withColumn("_stratum", stratum_of(F.col("rating"), inner))
    prefix = F.substring("_h", 1, PREFIX_DIGITS)
    counts = keyed.where(among).groupBy("_stratum", prefix.alias("_prefix")).agg(F.count(F.lit(1)).alias("_c"))
    by_stratum = Window.partitionBy("_stratum")
    running = by_stratum.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut_rows = (
        counts.withColumn("_quota", F.ceil(F.lit(p) * F.sum("_c").over(by_stratum)))
        .withColumn("_cum", F.sum("_c").over(running))
        .where((F.col("_cum") - F.col("_c") < F.col("_quota")) & (F.col("_quota") <= F.col("_cum")))
        .select("_stratum", "_prefix", (F.col("_quota") - (F.col("_cum") - F.col("_c"))).alias("_need"))
        .collect()
    )
    edge: Column = F.lit(False)
    need: Column = F.lit(0)
    for r in cut_rows:
        in_s = F.col("_stratum") == r["_stratum"]
        edge = edge | (in_s & (prefix == r["_prefix"]))
        need = F.when(in_s, F.lit(r["_need"])).otherwise(need)
    same_key = keyed.where(among & edge).groupBy("_stratum", "_h").agg(F.count(F.lit(1)).alias("_c"))
    last_keys = (
        same_key.withColumn("_before", F.sum("_c").over(by_stratum.orderBy("_h")) - F.col("_c"))
        .where((F.col("_before") < need) & (need <= F.col("_before") + F.col("_c")))
        .select("_stratum", "_h", "_c", (need - F.col("_before")).alias("_take"))
        .collect()
    )
    drawn: Column = F.lit(False)
    shared: Column = F.lit(False)
    take: Column = F.lit(0)
    for r in last_keys:
        in_s = F.col("_stratum") == r["_stratum"]
        drawn = drawn | (among & in_s & (F.col("_h") <= r["_h"]))
        if r["_take"] < r["_c"]:
            shared = shared | (among & in_s & (F.col("_h") == r["_h"]))
            take = F.when(in_s, F.lit(r["_take"])).otherwise(take)
    flagged = keyed.withColumn(flag, drawn)
    if any(r["_take"] < r["_c"] for r in last_keys):
        order = by_stratum.orderBy("user_id", "movie_id", "ts", "rating")
        some = keyed.where(shared).withColumn(flag, F.row_number().over(order) <= take)
        flagged = flagged.where(~shared).unionByName(some)
    return flagged.drop("_h", "_stratum")


def stratified_split(
    rows: DataFrame,
    p: float = HOLDOUT_FRACTION,
    salt: str = OUTER_SALT,
    holdout: str = "holdout",
    rest: str = "rest",
) -> DataFrame:
    """Seeded stratified sample and its complement, as a ``split`` column."""
    drawn = draw_stratified(rows, p, salt)
    return drawn.withColumn("split", F.when(F.col("_cand"), holdout).otherwise(rest)).drop("_cand")


def _cold(drawn: DataFrame, key: str, train: Column) -> DataFrame:
    """Values of ``key`` with drawn rows and none left in training, with a column ``_cold_<key>``."""
    levels = drawn.groupBy(key).agg(F.max("_cand").alias("_any"), F.max(train & ~F.col("_cand")).alias("_known"))
    return levels.where(F.col("_any") & ~F.col("_known")).select(key, F.lit(True).alias(f"_cold_{key}"))


def _hold_out(rows: DataFrame, p: float, salt: str, holdout: str, train: str, buckets: int) -> DataFrame:
    """``rows`` with some of those that ``split`` calls ``train`` relabelled ``holdout``: a warm stratified sample.

    No step takes the rows apart and together again, so they stay in their buckets.
    """
    in_train = F.col("split") == train
    drawn = materialize_buckets(draw_stratified(rows, p, salt, among=in_train), "drawn", "user_id", buckets)
    out = drawn
    warm = F.col("_cand")
    for key in ("user_id", "movie_id"):
        cold = materialize_buckets(_cold(drawn, key, in_train), f"cold_{key}", key, buckets)
        out = out.join(sized_broadcast(cold), key, "left")
        warm = warm & F.col(key).isNotNull() & F.col(f"_cold_{key}").isNull()
    return out.withColumn("split", F.when(warm, holdout).otherwise(F.col("split"))).select(*rows.columns)


def warm_holdout_split(
    rows: DataFrame,
    p: float = HOLDOUT_FRACTION,
    salt: str = OUTER_SALT,
    holdout: str = "validation",
    train: str = "train",
    buckets: int | None = None,
) -> DataFrame:
    """Stratified hold-out whose users and movies all occur in training.

    A drawn row stays in the hold-out only if its user and its movie both occur
    among the undrawn rows; otherwise it returns to training, so no row is lost.
    The drawn rows are written once, in ``buckets`` buckets by user.
    """
    return _hold_out(rows.withColumn("split", F.lit(train)), p, salt, holdout, train, buckets or user_buckets(rows))


def nested_warm_splits(rows: DataFrame, p: float = HOLDOUT_FRACTION, buckets: int | None = None) -> DataFrame:
    """The three-way labels, lazy over the written draws, so that callers write the rows only once, with their features.

    Validation comes from a warm hold-out of all rows; test from the same rule,
    with its own salt, on the outer training rows.
    """
    buckets = buckets or user_buckets(rows)
    outer = warm_holdout_split(rows, p, OUTER_SALT, "validation", "train", buckets)
    return _hold_out(outer, p, INNER_SALT, "test", "train", buckets)


def three_way_split(rows: DataFrame, p: float = HOLDOUT_FRACTION) -> DataFrame:
    """Validation by a warm hold-out of all rows, then test by the same rule on the rest.

    About 81% train, 9% test and 10% validation.  The inner draw uses its own
    salt, so the two draws are independent.  Rows come back from a table
    written partitioned by split, ready for model fitting.
    """
    return materialize(nested_warm_splits(rows, p), "three_way", "split").select(*rows.columns, "split")
