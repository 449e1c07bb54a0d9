WITH
-- include: _rating_lines
SELECT movie_id, avg(rating) AS avg, count(*) AS n FROM rl_valid GROUP BY movie_id
