WITH pairs AS (
    SELECT user_id, movie_id, count(*) AS c, min(rating) AS lo, max(rating) AS hi
    FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id
)
SELECT count(*) AS pairs, coalesce(sum(c), 0) AS rows, count(*) FILTER (WHERE hi > lo) AS changed,
       avg(hi - lo) AS mean_spread
FROM pairs WHERE c > 1
