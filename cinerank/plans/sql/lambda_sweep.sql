WITH
-- include: _effects
SELECT "lambda", rmse FROM sweep
