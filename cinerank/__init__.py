"""cinerank: rating analytics and prediction on Spark DataFrames.

The package reads rating logs and movie catalogues, makes reproducible
stratified hold-out sets, derives date, tenure and genre features, profiles
the data, fits a staged additive-effects model, factorizes its residuals with
ALS and reports accuracy.  Every operator is a function from DataFrame to
DataFrame, so Catalyst plans each job as a whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
