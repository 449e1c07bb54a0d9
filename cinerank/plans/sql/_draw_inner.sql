-- include: _draw_outer
-- Inner draw on the outer training rows, with its own salt: test and train.
, inner_rows AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'train'),
inner_q AS (
    SELECT min(rating) AS lo, max(rating) AS hi, quantile_cont(rating, 0.25) AS b1,
           quantile_cont(rating, 0.5) AS b2, quantile_cont(rating, 0.75) AS b3
    FROM inner_rows
),
inner_keyed AS (
    SELECT x.*,
           (CASE WHEN q.b1 > q.lo AND q.b1 < q.hi AND x.rating > q.b1 THEN 1 ELSE 0 END
            + CASE WHEN q.b2 > q.lo AND q.b2 < q.hi AND q.b2 <> q.b1 AND x.rating > q.b2 THEN 1 ELSE 0 END
            + CASE WHEN q.b3 > q.lo AND q.b3 < q.hi AND q.b3 <> q.b2 AND x.rating > q.b3 THEN 1 ELSE 0 END) AS stratum,
           md5(concat_ws('|', '1:inner', CAST(x.user_id AS VARCHAR), CAST(x.movie_id AS VARCHAR),
                         CAST(x.ts AS VARCHAR), CAST(x.rating AS VARCHAR))) AS h
    FROM inner_rows x CROSS JOIN inner_q q
),
inner_drawn AS (
    SELECT * EXCLUDE (h, stratum, rn, sn), rn <= ceil(CAST(0.1 AS DOUBLE) * sn) AS cand
    FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id, ts NULLS FIRST, rating) AS rn,
                 count(*) OVER (PARTITION BY stratum) AS sn
          FROM inner_keyed) ranked_inner
),
three_way AS (
    SELECT * FROM outer_split WHERE split = 'validation'
    UNION ALL
    SELECT d.* EXCLUDE (cand),
           CASE WHEN d.cand
                     AND d.user_id IN (SELECT user_id FROM inner_drawn WHERE NOT cand)
                     AND d.movie_id IN (SELECT movie_id FROM inner_drawn WHERE NOT cand)
                THEN 'test' ELSE 'train' END AS split
    FROM inner_drawn d
)
