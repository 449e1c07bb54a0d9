WITH
-- include: _effects
SELECT 'movie_id' AS feature, CAST(movie_id AS VARCHAR) AS level, b_movie AS effect, n FROM bm
UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), b_user, n FROM bu
UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR), b_year, n FROM e_year
UNION ALL SELECT 'age_rated', CAST(age_rated AS VARCHAR), b_age, n FROM e_age
UNION ALL SELECT 'week_rated', CAST(week_rated AS VARCHAR), b_week, n FROM e_week
UNION ALL SELECT 'weeks_since_first', CAST(weeks_since_first AS VARCHAR), b_tenure, n FROM e_tenure
UNION ALL SELECT 'genres', genres, b_genres, n FROM e_genres
UNION ALL SELECT 'mu', NULL, mu, (SELECT count(*) FROM train) FROM mu
