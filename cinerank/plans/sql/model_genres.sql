WITH
-- include: _effects
SELECT user_id, movie_id, ts, rating, CASE WHEN q5 < 0.5 THEN 0.5 WHEN q5 > 5 THEN 5.0 ELSE q5 END AS prediction FROM preds WHERE split = 'test'
