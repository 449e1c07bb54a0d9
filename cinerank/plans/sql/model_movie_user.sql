WITH
-- include: _effects
SELECT user_id, movie_id, ts, rating, p2 AS prediction_raw, CASE WHEN p2 < 0.5 THEN 0.5 WHEN p2 > 5 THEN 5.0 ELSE p2 END AS prediction FROM preds WHERE split = 'test'
