WITH
-- include: _draw_inner
SELECT user_id, movie_id, rating, ts, title, genres, split FROM three_way
