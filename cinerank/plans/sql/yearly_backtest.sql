WITH r AS (
    SELECT user_id, movie_id, rating, year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS y
    FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
),
-- Every scored year with all rows of the years before it.
past AS (SELECT t.y AS target, r.* FROM (SELECT DISTINCT y FROM r) t JOIN r ON r.y < t.y),
means AS (SELECT target, avg(rating) AS mu, count(*) AS train_rows FROM past GROUP BY target),
bm AS (
    SELECT target, movie_id, sum(rating - mu) / (count(*) + 4.75) AS b_movie
    FROM past JOIN means USING (target) GROUP BY target, movie_id
),
bu AS (
    SELECT target, user_id, sum(rating - mu - b_movie) / (count(*) + 4.75) AS b_user
    FROM past JOIN means USING (target) JOIN bm USING (target, movie_id) GROUP BY target, user_id
)
SELECT r.y AS year, train_rows, count(*) AS n, count(*) FILTER (WHERE b_user IS NULL) AS new_user_rows,
       count(*) FILTER (WHERE b_movie IS NULL) AS new_movie_rows, sqrt(avg(power(mu - rating, 2))) AS rmse_mean,
       sqrt(avg(power(least(greatest(mu + coalesce(b_movie, 0) + coalesce(b_user, 0), 0.5), 5) - rating, 2))) AS rmse
FROM r JOIN means ON means.target = r.y
     LEFT JOIN bm ON bm.target = r.y AND bm.movie_id = r.movie_id
     LEFT JOIN bu ON bu.target = r.y AND bu.user_id = r.user_id
GROUP BY r.y, train_rows
