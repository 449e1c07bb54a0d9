"""Staged additive-effects rating model.

The prediction is ``mu + b_movie + b_user + b_year + b_age + b_week + b_tenure
+ b_genres``.  Each stage is fitted once, in that order, on the residual the
earlier stages leave on the training rows: ``b(level) = sum(r) / (n + lambda)``.
Movie and user share a regularization ``lambda``; the other stages are plain
means.  NULL is a level of its own, and a level unseen in training adds 0.

How the work is laid out:

* Per-movie sums and counts of ``rating - mu`` do not depend on lambda, so one
  movie aggregate and one user aggregate (one sum column per lambda) serve
  every lambda at once: the unregularized models, the whole lambda sweep and
  the chosen lambda.  No model is refitted per lambda.
* After the user stage the training residual is written once.  The five
  remaining stages have few levels (years, ages, weeks, genre strings); each
  re-reads the narrow residual table and looks the earlier small effect tables
  up through size-checked broadcasts, so the plan grows linearly, not by
  doubling per stage, and no stage re-joins the large user table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import clamp, rmse
from cinerank.operators.joins import null_safe_lookup, sized_broadcast
from cinerank.session import materialize, materialize_buckets

# The lambda grid of the sweep: 1 to 6 by 0.25.
SWEEP_LAMBDAS = [1.0 + 0.25 * i for i in range(21)]

# Stages after movie and user, in fitting order: (feature column, effect column).
SMALL_STAGES = [
    ("release_year", "b_year"),
    ("age_rated", "b_age"),
    ("week_rated", "b_week"),
    ("weeks_since_first", "b_tenure"),
    ("genres", "b_genres"),
]
STAGE_FEATURES = ["movie_id", "user_id", *[f for f, _ in SMALL_STAGES]]


def global_mean(train: DataFrame) -> float:
    """Mean training rating, repeats counted (a driver-side scalar); 0 without rows."""
    return float(train.agg(F.avg("rating")).first()[0] or 0.0)


def _lam_name(i: int) -> str:
    return f"s_u{i}"


@dataclass
class MovieUserTotals:
    """Sums and counts behind the movie and user effects, for a list of lambdas.

    ``movies``: movie_id, s_m = sum(rating - mu), n_m.
    ``users``: user_id, n_u and one ``s_u<i>`` per lambda: the sum of
    ``rating - mu - b_movie(lambda_i)`` over the user's training rows.
    """

    mu: float
    lambdas: list[float]
    movies: DataFrame
    users: DataFrame
    movies_side: DataFrame | None = None
    users_side: DataFrame | None = None

    def index(self, lam: float) -> int:
        return self.lambdas.index(lam)

    def b_movie(self, lam: float) -> Column:
        return F.coalesce(F.col("s_m") / (F.col("n_m") + F.lit(lam)), F.lit(0.0))

    def b_user(self, lam: float) -> Column:
        i = self.index(lam)
        return F.coalesce(F.col(_lam_name(i)) / (F.col("n_u") + F.lit(lam)), F.lit(0.0))

    def attach(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the movie and user totals looked up (NULL where unseen).

        Whether each side is broadcast is decided once, from its row count.
        """
        if self.movies_side is None:
            self.movies_side = sized_broadcast(self.movies)
        if self.users_side is None:
            self.users_side = sized_broadcast(self.users)
        with_movie = rows.join(self.movies_side, "movie_id", "left")
        return with_movie.join(self.users_side, "user_id", "left")


def fit_movie_user(
    train: DataFrame, mu: float, lambdas: list[float], buckets: int | None = None, movies: DataFrame | None = None
) -> MovieUserTotals:
    """One movie aggregate and one user aggregate for all ``lambdas``.

    The user totals are written in ``buckets`` buckets by user.  Without a
    number they are not written but worked out by each use, which suits many
    lambdas that only one sweep needs.  ``movies`` are totals of an earlier fit.
    """
    if movies is None:
        movies = materialize(
            train.groupBy("movie_id").agg(
                F.sum(F.col("rating") - F.lit(mu)).alias("s_m"), F.count(F.lit(1)).alias("n_m")
            ),
            "movie_totals",
        )
    joined = train.select("user_id", "movie_id", "rating").join(sized_broadcast(movies), "movie_id", "left")
    sums = [
        F.sum(F.col("rating") - F.lit(mu) - F.col("s_m") / (F.col("n_m") + F.lit(lam))).alias(_lam_name(i))
        for i, lam in enumerate(lambdas)
    ]
    users = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"), *sums)
    if buckets:
        users = materialize_buckets(users, "user_totals", "user_id", buckets)
    return MovieUserTotals(mu, list(lambdas), movies, users)


def lambda_sweep(totals: MovieUserTotals, test: DataFrame, lambdas: list[float]) -> DataFrame:
    """Test RMSE of unclamped ``mu + b_movie + b_user`` for each lambda: lambda, rmse.

    One scoring pass computes every lambda's error as its own aggregate column.
    """
    scored = totals.attach(test.select("user_id", "movie_id", "rating"))
    aggs = [
        rmse(F.lit(totals.mu) + totals.b_movie(lam) + totals.b_user(lam), F.col("rating")).alias(f"r{i}")
        for i, lam in enumerate(lambdas)
    ]
    wide = scored.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(lam).alias("lambda"), F.col(f"r{i}").alias("rmse")) for i, lam in enumerate(lambdas)])
    return wide.select(F.explode(pairs).alias("p")).select("p.lambda", "p.rmse")


def pick_best_lambda(sweep_rows: list[tuple[float, float | None]]) -> tuple[float, float | None]:
    """Lowest RMSE after rounding to 12 significant digits; ties to the smallest lambda."""
    def key(pair: tuple[float, float | None]) -> tuple[int, float, float]:
        lam, r = pair
        if r is None or r != r:
            return (1, 0.0, lam)
        return (0, float(f"{r:.12g}"), lam)

    return min(sweep_rows, key=key)


@dataclass
class EffectsModel:
    """Fitted staged model: mu, lambda, movie/user totals and the small effect tables."""

    mu: float
    lam: float
    totals: MovieUserTotals
    small: list[tuple[str, str, DataFrame]] = field(default_factory=list)

    def attach(self, rows: DataFrame, unseen: str = "zero") -> DataFrame:
        """``rows`` with every effect as a column.

        A level unseen in training has the effect 0.  With ``unseen="null"`` a
        level of the stages after movie and user keeps NULL instead, and so
        does the prediction.
        """
        out = self.totals.attach(rows)
        out = out.withColumn("b_movie", self.totals.b_movie(self.lam)).withColumn(
            "b_user", self.totals.b_user(self.lam)
        )
        for feature, name, table in self.small:
            out = null_safe_lookup(out, table, feature, [name], checked=True)
            if unseen == "zero":
                out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))
        return out

    def baseline(self, upto: int | None = None) -> Column:
        """Unclamped ``mu + b_movie + b_user`` plus the first ``upto`` small stages (all by default)."""
        names = [name for _, name, _ in self.small][: (len(self.small) if upto is None else upto)]
        expr = F.lit(self.mu) + F.col("b_movie") + F.col("b_user")
        for name in names:
            expr = expr + F.col(name)
        return expr

    def predict(self, rows: DataFrame, keep: list[str] | None = None, clamped: bool = True) -> DataFrame:
        """Rows (``keep`` columns, all by default) with ``prediction``, clamped unless told not to."""
        attached = self.attach(rows)
        pred = clamp(self.baseline()) if clamped else self.baseline()
        cols = keep if keep is not None else rows.columns
        return attached.select(*cols, pred.alias("prediction"))

    def effect_rows(self) -> DataFrame:
        """One row per (feature, level): feature, level as text, effect, n training rows; plus mu."""
        lam = self.lam
        t = self.totals
        movie = t.movies.select(
            F.lit("movie_id").alias("feature"),
            F.col("movie_id").cast("string").alias("level"),
            (F.col("s_m") / (F.col("n_m") + F.lit(lam))).alias("effect"),
            F.col("n_m").alias("n"),
        )
        i = t.index(lam)
        user = t.users.select(
            F.lit("user_id").alias("feature"),
            F.col("user_id").cast("string").alias("level"),
            (F.col(_lam_name(i)) / (F.col("n_u") + F.lit(lam))).alias("effect"),
            F.col("n_u").alias("n"),
        )
        out = movie.unionByName(user)
        for feature, name, table in self.small:
            out = out.unionByName(
                table.select(
                    F.lit(feature).alias("feature"),
                    F.col(feature).cast("string").alias("level"),
                    F.col(name).alias("effect"),
                    F.col("n"),
                )
            )
        n_train = t.users.agg(F.sum("n_u")).first()[0]
        mu_row = t.movies.sparkSession.createDataFrame(
            [("mu", None, self.mu, int(n_train or 0))], "feature string, level string, effect double, n long"
        )
        return out.unionByName(mu_row)


def fit_small_stages(model: EffectsModel, train: DataFrame) -> EffectsModel:
    """Fit the stages that ``model`` lacks after movie and user, in order, on the written user-stage residual."""
    keys = [f for f, _ in SMALL_STAGES]
    attached = model.totals.attach(train.select("user_id", "movie_id", "rating", *keys))
    residual = materialize(
        attached.select(
            *keys,
            (F.col("rating") - F.lit(model.mu) - model.totals.b_movie(model.lam) - model.totals.b_user(model.lam)).alias("_r"),
        ),
        "residual_after_user",
    )
    for feature, name in SMALL_STAGES[len(model.small) :]:
        cur = residual
        r = F.col("_r")
        for prev_feature, prev_name, table in model.small:
            cur = null_safe_lookup(cur, table, prev_feature, [prev_name], checked=True)
            r = r - F.coalesce(F.col(prev_name), F.lit(0.0))
        table = materialize(
            cur.groupBy(feature).agg((F.sum(r) / F.count(F.lit(1))).alias(name), F.count(F.lit(1)).alias("n")),
            f"effect_{feature}",
        )
        model.small.append((feature, name, sized_broadcast(table)))
    return model
