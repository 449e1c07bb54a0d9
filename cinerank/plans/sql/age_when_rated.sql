WITH
-- include: _dates
SELECT user_id, movie_id, ts, release_year, age_rated FROM dated
