WITH rated AS (
    SELECT user_id, movie_id, ts, rating,
           DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date_rated
    FROM ratings WHERE rating IS NOT NULL
),
firsts AS (SELECT user_id, min(date_rated) AS first_rated FROM rated WHERE ts IS NOT NULL GROUP BY user_id)
SELECT r.user_id, r.movie_id, r.ts, r.rating, r.date_rated, f.first_rated,
       CAST(r.date_rated - f.first_rated AS INTEGER) AS days_since_first
FROM rated r LEFT JOIN firsts f ON r.user_id = f.user_id
