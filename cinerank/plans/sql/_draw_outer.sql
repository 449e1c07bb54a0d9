-- Rated rows (rating and movie id present) with raw and repaired catalog fields.
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
           CAST(NULLIF(regexp_extract(m.title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year,
           CASE WHEN r.movie_id IN (8965, 54001, 58559, 62999, 3159)
                     AND strpos(CASE WHEN m.genres = '(no genres listed)' THEN 'Drama' ELSE m.genres END, '|IMAX') > 0
                THEN substr(m.genres, 1, strpos(m.genres, '|IMAX') - 1) || substr(m.genres, strpos(m.genres, '|IMAX') + 5)
                WHEN m.genres = '(no genres listed)' THEN 'Drama'
                ELSE m.genres END AS genres_fixed
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL
),
-- Outer draw: quartile strata, then the ceil(0.1 n) smallest salted md5 keys per stratum.
outer_q AS (
    SELECT min(rating) AS lo, max(rating) AS hi, quantile_cont(rating, 0.25) AS b1,
           quantile_cont(rating, 0.5) AS b2, quantile_cont(rating, 0.75) AS b3
    FROM rated
),
outer_keyed AS (
    SELECT x.*,
           (CASE WHEN q.b1 > q.lo AND q.b1 < q.hi AND x.rating > q.b1 THEN 1 ELSE 0 END
            + CASE WHEN q.b2 > q.lo AND q.b2 < q.hi AND q.b2 <> q.b1 AND x.rating > q.b2 THEN 1 ELSE 0 END
            + CASE WHEN q.b3 > q.lo AND q.b3 < q.hi AND q.b3 <> q.b2 AND x.rating > q.b3 THEN 1 ELSE 0 END) AS stratum,
           md5(concat_ws('|', '1:outer', CAST(x.user_id AS VARCHAR), CAST(x.movie_id AS VARCHAR),
                         CAST(x.ts AS VARCHAR), CAST(x.rating AS VARCHAR))) AS h
    FROM rated x CROSS JOIN outer_q q
),
outer_drawn AS (
    SELECT * EXCLUDE (h, stratum, rn, sn), rn <= ceil(CAST(0.1 AS DOUBLE) * sn) AS cand
    FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id, ts NULLS FIRST, rating) AS rn,
                 count(*) OVER (PARTITION BY stratum) AS sn
          FROM outer_keyed) ranked_outer
),
outer_split AS (
    SELECT d.* EXCLUDE (cand),
           CASE WHEN d.cand
                     AND d.user_id IN (SELECT user_id FROM outer_drawn WHERE NOT cand)
                     AND d.movie_id IN (SELECT movie_id FROM outer_drawn WHERE NOT cand)
                THEN 'validation' ELSE 'train' END AS split
    FROM outer_drawn d
)
