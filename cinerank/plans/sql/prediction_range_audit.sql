WITH
-- include: _effects
SELECT min(q5) AS min_pred, max(q5) AS max_pred,
       count(*) FILTER (WHERE q5 < 0.5) AS n_below, count(*) FILTER (WHERE q5 > 5) AS n_above
FROM preds WHERE split = 'test'
