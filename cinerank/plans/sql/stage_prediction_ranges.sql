WITH
-- include: _effects
, t AS (SELECT * FROM preds WHERE split = 'test')
SELECT 3 AS step, 'Movie and user effects' AS model, min(p2) AS min_pred, max(p2) AS max_pred,
       count(*) FILTER (WHERE p2 < 0.5) AS n_below, count(*) FILTER (WHERE p2 > 5) AS n_above FROM t
UNION ALL
SELECT 5 AS step, 'Regularized movie and user effects' AS model, min(q0) AS min_pred, max(q0) AS max_pred,
       count(*) FILTER (WHERE q0 < 0.5) AS n_below, count(*) FILTER (WHERE q0 > 5) AS n_above FROM t
UNION ALL
SELECT 6 AS step, 'Plus release year' AS model, min(q1) AS min_pred, max(q1) AS max_pred,
       count(*) FILTER (WHERE q1 < 0.5) AS n_below, count(*) FILTER (WHERE q1 > 5) AS n_above FROM t
UNION ALL
SELECT 7 AS step, 'Plus age when rated' AS model, min(q2) AS min_pred, max(q2) AS max_pred,
       count(*) FILTER (WHERE q2 < 0.5) AS n_below, count(*) FILTER (WHERE q2 > 5) AS n_above FROM t
UNION ALL
SELECT 8 AS step, 'Plus week rated' AS model, min(q3) AS min_pred, max(q3) AS max_pred,
       count(*) FILTER (WHERE q3 < 0.5) AS n_below, count(*) FILTER (WHERE q3 > 5) AS n_above FROM t
UNION ALL
SELECT 9 AS step, 'Plus weeks since first rating' AS model, min(q4) AS min_pred, max(q4) AS max_pred,
       count(*) FILTER (WHERE q4 < 0.5) AS n_below, count(*) FILTER (WHERE q4 > 5) AS n_above FROM t
UNION ALL
SELECT 10 AS step, 'Plus genres' AS model, min(q5) AS min_pred, max(q5) AS max_pred,
       count(*) FILTER (WHERE q5 < 0.5) AS n_below, count(*) FILTER (WHERE q5 > 5) AS n_above FROM t
