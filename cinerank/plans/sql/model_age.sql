WITH
-- include: _effects
SELECT user_id, movie_id, ts, rating, CASE WHEN q2 < 0.5 THEN 0.5 WHEN q2 > 5 THEN 5.0 ELSE q2 END AS prediction FROM preds WHERE split = 'test'
