WITH
-- include: _effects
SELECT user_id, movie_id, ts, rating, CASE WHEN q1 < 0.5 THEN 0.5 WHEN q1 > 5 THEN 5.0 ELSE q1 END AS prediction FROM preds WHERE split = 'test'
