WITH q AS (
    SELECT min(rating) AS lo, max(rating) AS hi, quantile_cont(rating, 0.25) AS b1,
           quantile_cont(rating, 0.5) AS b2, quantile_cont(rating, 0.75) AS b3
    FROM ratings WHERE rating IS NOT NULL
),
keyed AS (
    SELECT x.user_id, x.movie_id, x.rating, x.ts,
           (CASE WHEN q.b1 > q.lo AND q.b1 < q.hi AND x.rating > q.b1 THEN 1 ELSE 0 END
            + CASE WHEN q.b2 > q.lo AND q.b2 < q.hi AND q.b2 <> q.b1 AND x.rating > q.b2 THEN 1 ELSE 0 END
            + CASE WHEN q.b3 > q.lo AND q.b3 < q.hi AND q.b3 <> q.b2 AND x.rating > q.b3 THEN 1 ELSE 0 END) AS stratum,
           md5(concat_ws('|', '1:outer', CAST(x.user_id AS VARCHAR), CAST(x.movie_id AS VARCHAR),
                         CAST(x.ts AS VARCHAR), CAST(x.rating AS VARCHAR))) AS h
    FROM ratings x CROSS JOIN q WHERE x.rating IS NOT NULL
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN rn <= ceil(CAST(0.1 AS DOUBLE) * sn) THEN 'holdout' ELSE 'rest' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id, ts NULLS FIRST, rating) AS rn,
             count(*) OVER (PARTITION BY stratum) AS sn FROM keyed) ranked
