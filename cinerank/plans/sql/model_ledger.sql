WITH
-- include: _effects
, t AS (SELECT * FROM preds WHERE split = 'test'),
v AS (SELECT * FROM preds WHERE split = 'validation')
SELECT CAST(step AS INTEGER) AS step, model, rmse FROM (
    SELECT 1 AS step, 'Mean rating' AS model, sqrt(avg(power(mu - rating, 2))) AS rmse FROM t
    UNION ALL SELECT 2, 'Movie effect', sqrt(avg(power(p1 - rating, 2))) FROM t
    UNION ALL SELECT 3, 'Movie and user effects', sqrt(avg(power(p2 - rating, 2))) FROM t
    UNION ALL SELECT 4, 'Movie and user effects, clamped', sqrt(avg(power(CASE WHEN p2 < 0.5 THEN 0.5 WHEN p2 > 5 THEN 5.0 ELSE p2 END - rating, 2))) FROM t
    UNION ALL SELECT 5, 'Regularized movie and user effects', sqrt(avg(power(CASE WHEN q0 < 0.5 THEN 0.5 WHEN q0 > 5 THEN 5.0 ELSE q0 END - rating, 2))) FROM t
    UNION ALL SELECT 6, 'Plus release year', sqrt(avg(power(CASE WHEN q1 < 0.5 THEN 0.5 WHEN q1 > 5 THEN 5.0 ELSE q1 END - rating, 2))) FROM t
    UNION ALL SELECT 7, 'Plus age when rated', sqrt(avg(power(CASE WHEN q2 < 0.5 THEN 0.5 WHEN q2 > 5 THEN 5.0 ELSE q2 END - rating, 2))) FROM t
    UNION ALL SELECT 8, 'Plus week rated', sqrt(avg(power(CASE WHEN q3 < 0.5 THEN 0.5 WHEN q3 > 5 THEN 5.0 ELSE q3 END - rating, 2))) FROM t
    UNION ALL SELECT 9, 'Plus weeks since first rating', sqrt(avg(power(CASE WHEN q4 < 0.5 THEN 0.5 WHEN q4 > 5 THEN 5.0 ELSE q4 END - rating, 2))) FROM t
    UNION ALL SELECT 10, 'Plus genres', sqrt(avg(power(CASE WHEN q5 < 0.5 THEN 0.5 WHEN q5 > 5 THEN 5.0 ELSE q5 END - rating, 2))) FROM t
    UNION ALL SELECT 11, 'Effects model on validation', sqrt(avg(power(CASE WHEN q5 < 0.5 THEN 0.5 WHEN q5 > 5 THEN 5.0 ELSE q5 END - rating, 2))) FROM v
) ledger
