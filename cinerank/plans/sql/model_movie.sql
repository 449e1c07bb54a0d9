WITH
-- include: _effects
SELECT user_id, movie_id, ts, rating, p1 AS prediction FROM preds WHERE split = 'test'
