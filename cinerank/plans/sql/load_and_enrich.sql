WITH
-- include: _rating_lines
,
-- include: _movie_lines
, catalog AS (
    SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS k FROM ml_valid
    ) x WHERE k = 1
)
SELECT r.line_no, r.user_id, r.movie_id, r.rating, r.ts, c.title, c.genres
FROM rl_valid r LEFT JOIN catalog c ON r.movie_id = c.movie_id
