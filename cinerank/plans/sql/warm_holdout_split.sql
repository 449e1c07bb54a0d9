WITH
-- include: _draw_outer
SELECT user_id, movie_id, rating, ts, title, genres, split FROM outer_split
