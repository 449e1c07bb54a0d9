WITH
-- include: _rating_lines
, both_sources AS (
    SELECT user_id, movie_id, rating, ts, NULL AS line_no FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, ts, line_no FROM rl_valid
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, line_no DESC NULLS LAST, rating DESC
           ) AS turn
    FROM both_sources
),
events AS (
    SELECT user_id, movie_id, count(*) AS events
    FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM both_sources)
    GROUP BY user_id, movie_id
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, e.events
FROM ranked r JOIN events e ON r.user_id = e.user_id AND r.movie_id = e.movie_id
WHERE r.turn = 1
