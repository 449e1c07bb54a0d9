"""Hold-out sets, the staged effects model and its evaluation.

The labelled, feature-complete rows are written once per input folder and
Spark application and shared by every model job, as is the fitted model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import clamp, rmse
from cinerank.operators.effects import (
    SWEEP_LAMBDAS,
    EffectsModel,
    MovieUserTotals,
    fit_movie_user,
    fit_small_stages,
    global_mean,
    lambda_sweep as sweep_lambdas,
    pick_best_lambda,
)
from cinerank.operators.enrich import movie_dimension
from cinerank.operators.joins import ensure_parallelism, sized_broadcast
from cinerank.operators.features import (
    add_date_features,
    add_weeks_since_first,
    first_rating_dates,
    shared_first_dates,
)
from cinerank.operators.splits import (
    OUTER_SALT,
    nested_warm_splits,
    stratified_split as draw_split,
    user_buckets,
    warm_holdout_split as warm_split,
)
from cinerank.session import materialize, materialize_buckets, memoize, work_path
from cinerank.sources import read_movies, read_ratings, write_triples

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "split"]
MODEL_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "genres",
    "date_rated",
    "release_year",
    "age_rated",
    "week_rated",
    "weeks_since_first",
]
SCORED_COLUMNS = ["user_id", "movie_id", "ts", "rating", "prediction"]


def rated_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ratings that can be modelled: a rating and a movie id are present (four columns)."""
    return read_ratings(spark, base).where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())


def row_buckets(spark: SparkSession, base: str) -> int:
    """In how many buckets by user the labelled rows and the totals of users lie."""
    return memoize(spark, "row_buckets", base, lambda: user_buckets(rated_rows(spark, base)))


def with_catalog(rows: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """``rows`` with title, raw genres, release_year and repaired ``genres_fixed`` of their movie.

    The splits run on the four rating columns only; catalog fields are joined
    once, here, through a size-checked broadcast of the catalog.
    """
    dim = movie_dimension(read_movies(spark, base))
    return rows.join(sized_broadcast(dim), "movie_id", "left")


def model_input(spark: SparkSession, base: str) -> DataFrame:
    """Rows labelled train, test or validation, with every model feature; written once.

    ``genres`` is the repaired genre string and ``genres_raw`` the catalog's.
    weeks_since_first counts from the earlier of the user's first dates in
    validation and in the other rows, and is NULL for users missing from either.
    """

    def build() -> DataFrame:
        buckets = row_buckets(spark, base)
        split = nested_warm_splits(rated_rows(spark, base), buckets=buckets)
        firsts = shared_first_dates(split, "validation")
        feats = add_date_features(with_catalog(add_weeks_since_first(split, firsts), spark, base))
        out = feats.select(
            "user_id",
            "movie_id",
            "rating",
            "ts",
            "title",
            F.col("genres_fixed").alias("genres"),
            F.col("genres").alias("genres_raw"),
            "date_rated",
            "release_year",
            "age_rated",
            "week_rated",
            "weeks_since_first",
            "split",
        )
        # By movie, so that its texts repeat and take hardly any space, however large the catalog is.
        return materialize_buckets(out, "model_input", "user_id", buckets, "split", sort_by="movie_id")

    return memoize(spark, "model_input", base, build)


@dataclass
class FittedEffects:
    """Everything the model jobs share: labelled rows, mu, totals, sweep and the model."""

    rows: DataFrame
    mu: float
    totals: MovieUserTotals
    sweep: DataFrame
    best_lambda: float
    best_rmse: float | None
    model: EffectsModel
    model_dir: str


def fitted_effects(spark: SparkSession, base: str) -> FittedEffects:
    """Fit the staged model on train (lambda chosen on test) and save it; once per input."""

    def build() -> FittedEffects:
        rows = model_input(spark, base)
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        mu = global_mean(train)
        every = fit_movie_user(train, mu, SWEEP_LAMBDAS)
        sweep = materialize(sweep_lambdas(every, test, SWEEP_LAMBDAS), "lambda_sweep")
        best_lam, best_rmse = pick_best_lambda([(r["lambda"], r["rmse"]) for r in sweep.collect()])
        totals = fit_movie_user(train, mu, [0.0, best_lam], row_buckets(spark, base), every.movies)
        model = fit_small_stages(EffectsModel(mu, best_lam, totals), train)
        model_dir = work_path(spark, "effects_model")
        model.effect_rows().write.partitionBy("feature").parquet(f"{model_dir}/effects")
        spark.createDataFrame([(mu, best_lam)], "mu double, lambda double").write.parquet(f"{model_dir}/params")
        return FittedEffects(rows, mu, totals, sweep, best_lam, best_rmse, model, model_dir)

    return memoize(spark, "fitted_effects", base, build)


def split_rows(spark: SparkSession, base: str, split: str) -> DataFrame:
    return model_input(spark, base).where(F.col("split") == split)


# ---------------------------------------------------------------- splits and features


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 10% sample stratified by rating ('holdout') and its complement ('rest')."""
    ratings = ensure_parallelism(read_ratings(spark, base).where(F.col("rating").isNotNull()))
    return draw_split(ratings, salt=OUTER_SALT).select("user_id", "movie_id", "rating", "ts", "split")


def warm_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """10% stratified validation set whose users and movies all occur in training; written by split."""
    labelled = with_catalog(warm_split(rated_rows(spark, base)), spark, base).select(*SPLIT_COLUMNS)
    # By movie, so that its texts repeat and take hardly any space, however large the catalog is.
    labelled = labelled.sortWithinPartitions("split", "movie_id")
    return materialize(labelled, "warm_holdout", "split").select(*SPLIT_COLUMNS)


def three_way_split(spark: SparkSession, base: str) -> DataFrame:
    """Train, test and validation (about 81/9/10), both hold-outs warm; read from the written model input."""
    rows = model_input(spark, base)
    return rows.select(*SPLIT_COLUMNS[:5], F.col("genres_raw").alias("genres"), "split")


def weeks_since_first(spark: SparkSession, base: str) -> DataFrame:
    """Warm hold-out rows with first_rated (earlier of both sides' first dates) and weeks since it."""
    rows = model_input(spark, base).withColumn(
        "split", F.when(F.col("split") == "validation", "validation").otherwise("train")
    )
    firsts = shared_first_dates(rows, "validation")
    return add_weeks_since_first(rows.select("user_id", "movie_id", "rating", "ts", "split"), firsts).select(
        "user_id", "movie_id", "rating", "ts", "split", "first_rated", "weeks_since_first"
    )


def feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every enriched rating with all model features (lazy); tenure from the user's first date over all rows."""
    ratings = read_ratings(spark, base)
    # Joined to first dates while narrow, as that may move all rows; the catalog's texts come after.
    rows = add_weeks_since_first(ratings, first_rating_dates(ratings))
    feats = add_date_features(with_catalog(rows, spark, base))
    return feats.select(*MODEL_COLUMNS[:5], F.col("genres_fixed").alias("genres"), *MODEL_COLUMNS[6:])


def model_input_features(spark: SparkSession, base: str) -> DataFrame:
    """Every enriched rating with all model features, written as the feature table."""
    return materialize(feature_rows(spark, base), "model_input_features")


# ---------------------------------------------------------------- models on test


def model_global_mean(spark: SparkSession, base: str) -> DataFrame:
    """Training mean ``mu`` and the test RMSE of predicting it for every rating."""
    fit = fitted_effects(spark, base)
    test = fit.rows.where(F.col("split") == "test")
    return test.agg(F.lit(fit.mu).alias("mu"), rmse(F.lit(fit.mu), F.col("rating")).alias("rmse"))


def _test_with_totals(fit: FittedEffects) -> DataFrame:
    test = fit.rows.where(F.col("split") == "test").select("user_id", "movie_id", "ts", "rating")
    return fit.totals.attach(test)


def model_movie(spark: SparkSession, base: str) -> DataFrame:
    """Model 1 on test: mu plus the unregularized movie effect, not clamped."""
    fit = fitted_effects(spark, base)
    pred = F.lit(fit.mu) + fit.totals.b_movie(0.0)
    return _test_with_totals(fit).select("user_id", "movie_id", "ts", "rating", pred.alias("prediction"))


def model_movie_user(spark: SparkSession, base: str) -> DataFrame:
    """Models 2 and 2b on test: mu plus unregularized movie and user effects, raw and clamped."""
    fit = fitted_effects(spark, base)
    raw = F.lit(fit.mu) + fit.totals.b_movie(0.0) + fit.totals.b_user(0.0)
    return _test_with_totals(fit).select(
        "user_id", "movie_id", "ts", "rating", raw.alias("prediction_raw"), clamp(raw).alias("prediction")
    )


def staged_model(spark: SparkSession, base: str, stages: int) -> DataFrame:
    """Test rows scored by regularized movie and user effects plus the first ``stages`` later stages, clamped.

    The model is the one fitted for the ledger, cut after ``stages`` of its
    small stages; nothing is refitted, so each prediction equals that model's
    row of the ledger.
    """
    fit = fitted_effects(spark, base)
    m = fit.model
    cut = EffectsModel(m.mu, m.lam, m.totals, m.small[:stages])
    test = fit.rows.where(F.col("split") == "test")
    return cut.predict(test, keep=SCORED_COLUMNS[:4])


def model_regularized(spark: SparkSession, base: str) -> DataFrame:
    """Model 3 on test: mu plus movie and user effects shrunk with the chosen lambda, clamped."""
    return staged_model(spark, base, 0)


def model_release_year(spark: SparkSession, base: str) -> DataFrame:
    """Model 4 on test: Model 3 plus the release-year effect, clamped."""
    return staged_model(spark, base, 1)


def model_age(spark: SparkSession, base: str) -> DataFrame:
    """Model 5 on test: Model 4 plus the effect of the movie's age when rated, clamped."""
    return staged_model(spark, base, 2)


def model_week(spark: SparkSession, base: str) -> DataFrame:
    """Model 6 on test: Model 5 plus the rating-week effect, clamped."""
    return staged_model(spark, base, 3)


def model_tenure(spark: SparkSession, base: str) -> DataFrame:
    """Model 7 on test: Model 6 plus one weeks-since-first-rating curve shared by all users, clamped."""
    return staged_model(spark, base, 4)


def model_genres(spark: SparkSession, base: str) -> DataFrame:
    """Model 8 on test: Model 7 plus the effect of the whole repaired genre string, clamped."""
    return staged_model(spark, base, 5)


def lambda_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE of regularized movie plus user effects for lambda 1 to 6 by 0.25, unclamped."""
    return fitted_effects(spark, base).sweep.select("lambda", "rmse")


def best_lambda(spark: SparkSession, base: str) -> DataFrame:
    """The sweep's lambda with the lowest RMSE (12 significant digits); the smallest wins a tie."""
    fit = fitted_effects(spark, base)
    return fit.sweep.where(F.col("lambda") == F.lit(fit.best_lambda)).select("lambda", "rmse")


def effects_model_fit(spark: SparkSession, base: str) -> DataFrame:
    """The fitted model as rows: feature, level (text), effect, n; plus mu.  Saved per feature."""
    fit = fitted_effects(spark, base)
    return spark.read.parquet(f"{fit.model_dir}/effects").select("feature", "level", "effect", "n")


LEDGER_NAMES = [
    "Mean rating",
    "Movie effect",
    "Movie and user effects",
    "Movie and user effects, clamped",
    "Regularized movie and user effects",
    "Plus release year",
    "Plus age when rated",
    "Plus week rated",
    "Plus weeks since first rating",
    "Plus genres",
    "Effects model on validation",
]


def ledger_predictions(fit: FittedEffects) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Test and validation rows with all effects, and each effects model's prediction with the rows it is for."""
    m = fit.model
    keys = [f for f, _, _ in m.small]
    rows = fit.rows.where(F.col("split").isin("test", "validation")).select(
        "user_id", "movie_id", "rating", "split", *keys
    )
    t = fit.totals
    mu = F.lit(fit.mu)
    on_test = F.col("split") == "test"
    on_val = F.col("split") == "validation"
    raw2 = mu + t.b_movie(0.0) + t.b_user(0.0)
    return m.attach(rows), [
        (mu, on_test),
        (mu + t.b_movie(0.0), on_test),
        (raw2, on_test),
        (clamp(raw2), on_test),
        *[(clamp(m.baseline(k)), on_test) for k in range(len(m.small) + 1)],
        (clamp(m.baseline()), on_val),
    ]


def ledger_scores(fit: FittedEffects) -> DataFrame:
    """One aggregate pass over test and validation computing the RMSE of every effects model."""
    scored, preds = ledger_predictions(fit)
    return scored.agg(*[rmse(p, F.col("rating"), where).alias(f"r{i}") for i, (p, where) in enumerate(preds)])


def _ledger_rows(wide: DataFrame, names: list[str], columns: list[str]) -> DataFrame:
    items = [
        F.struct(F.lit(i + 1).cast("int").alias("step"), F.lit(name).alias("model"), F.col(c).alias("rmse"))
        for i, (name, c) in enumerate(zip(names, columns))
    ]
    return wide.select(F.explode(F.array(*items)).alias("l")).select("l.step", "l.model", "l.rmse")


def model_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Eleven RMSEs: mean, Models 1 to 8 on test, and Model 8 on validation; written."""
    fit = fitted_effects(spark, base)
    wide = ledger_scores(fit)
    ledger = _ledger_rows(wide, LEDGER_NAMES, [f"r{i}" for i in range(len(LEDGER_NAMES))])
    return materialize(ledger, "model_ledger")


def stage_prediction_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Range of each unclamped model's test predictions, from Model 2 to Model 8.

    step and model as in the ledger, min_pred, max_pred, n_below (under 0.5)
    and n_above (over 5): how far each added effect pushes predictions out of
    the star range before clamping.  One scoring pass serves every model.
    """
    fit = fitted_effects(spark, base)
    m = fit.model
    t = fit.totals
    keys = [f for f, _, _ in m.small]
    test = fit.rows.where(F.col("split") == "test").select("user_id", "movie_id", "rating", *keys)
    scored = m.attach(test)
    models = [(3, F.lit(fit.mu) + t.b_movie(0.0) + t.b_user(0.0))]
    models += [(5 + k, m.baseline(k)) for k in range(len(m.small) + 1)]
    aggs = []
    for i, (_, p) in enumerate(models):
        aggs += [
            F.min(p).alias(f"lo{i}"),
            F.max(p).alias(f"hi{i}"),
            F.count_if(p < 0.5).alias(f"below{i}"),
            F.count_if(p > 5.0).alias(f"above{i}"),
        ]
    wide = scored.agg(*aggs)
    items = [
        F.struct(
            F.lit(step).cast("int").alias("step"),
            F.lit(LEDGER_NAMES[step - 1]).alias("model"),
            F.col(f"lo{i}").alias("min_pred"),
            F.col(f"hi{i}").alias("max_pred"),
            F.col(f"below{i}").alias("n_below"),
            F.col(f"above{i}").alias("n_above"),
        )
        for i, (step, _) in enumerate(models)
    ]
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def validate_effects(spark: SparkSession, base: str) -> DataFrame:
    """Validation rows scored by the fitted eight-part model (clamped), without refitting."""
    fit = fitted_effects(spark, base)
    rows = fit.rows.where(F.col("split") == "validation")
    return fit.model.predict(rows, keep=SCORED_COLUMNS[:4])


# Bands of a user's training ratings: (label, lowest count, highest count); the last is open-ended.
TRAINING_BANDS = [("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("over 100", 101, None)]


def validation_error_by_activity(spark: SparkSession, base: str) -> DataFrame:
    """Validation RMSE of the clamped effects model per band of the user's training ratings.

    band, users, n (validation rows), rmse.  Shows how much worse the model
    does for users with few training ratings, whose user effect is shrunk
    hardest.  The training count is the n_u of the fitted user totals, so no
    extra pass over training is needed.
    """
    fit = fitted_effects(spark, base)
    m = fit.model
    keys = [f for f, _, _ in m.small]
    rows = fit.rows.where(F.col("split") == "validation").select("user_id", "movie_id", "rating", *keys)
    scored = m.attach(rows)
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(TRAINING_BANDS):
        cond = F.col("n_u") >= lo if hi is None else F.col("n_u").between(lo, hi)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return scored.groupBy(band.alias("band")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("n"),
        rmse(clamp(m.baseline()), F.col("rating")).alias("rmse"),
    )


def scored_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validation rows with title and the clamped effects prediction."""
    fit = fitted_effects(spark, base)
    rows = fit.rows.where(F.col("split") == "validation")
    return fit.model.predict(rows, keep=[*SCORED_COLUMNS[:4], "title"])


def residual_rows(spark: SparkSession, base: str) -> DataFrame:
    """split, user_id, movie_id, residual = rating minus the unclamped model, for every row."""
    fit = fitted_effects(spark, base)
    scored = fit.model.predict(fit.rows, keep=["split", "user_id", "movie_id", "rating"], clamped=False)
    return scored.select("split", "user_id", "movie_id", (F.col("rating") - F.col("prediction")).alias("residual"))


def residual_triples_written(spark: SparkSession, base: str) -> tuple[DataFrame, str]:
    """Residuals written once: a Parquet copy by split and one space-separated file set per split."""

    def build() -> tuple[DataFrame, str]:
        table = materialize(residual_rows(spark, base), "residuals", "split")
        folder = work_path(spark, "residual_triples")
        for split in ("train", "test", "validation"):
            write_triples(table.where(F.col("split") == split), f"{folder}/{split}")
        return table, folder

    return memoize(spark, "residual_triples", base, build)


def residual_triples(spark: SparkSession, base: str) -> DataFrame:
    """Residual of the unclamped effects model per row of each split; also written as text triples."""
    table, _ = residual_triples_written(spark, base)
    return table.select("split", "user_id", "movie_id", "residual")


def prediction_range_audit(spark: SparkSession, base: str) -> DataFrame:
    """Range of unclamped effects predictions on test and how many fall outside [0.5, 5]."""
    fit = fitted_effects(spark, base)
    p = fit.model.predict(fit.rows.where(F.col("split") == "test"), keep=[], clamped=False)
    pred = F.col("prediction")
    return p.agg(
        F.min(pred).alias("min_pred"),
        F.max(pred).alias("max_pred"),
        F.count_if(pred < 0.5).alias("n_below"),
        F.count_if(pred > 5.0).alias("n_above"),
    )
