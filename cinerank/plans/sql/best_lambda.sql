WITH
-- include: _effects
SELECT lam AS "lambda", rmse FROM best
