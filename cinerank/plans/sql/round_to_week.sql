WITH
-- include: _dates
SELECT user_id, movie_id, ts, date_rated, week_rated FROM dated WHERE ts IS NOT NULL
