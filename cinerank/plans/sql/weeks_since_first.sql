WITH
-- include: _draw_outer
, d AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date_rated FROM outer_split),
f AS (
    SELECT user_id, min(date_rated) FILTER (WHERE split = 'train') AS f_rest,
           min(date_rated) FILTER (WHERE split = 'validation') AS f_val
    FROM d GROUP BY user_id
),
ff AS (SELECT user_id, least(f_rest, f_val) AS first_rated FROM f WHERE f_rest IS NOT NULL AND f_val IS NOT NULL)
SELECT d.user_id, d.movie_id, d.rating, d.ts, d.split, ff.first_rated,
       CAST(round((d.date_rated - ff.first_rated) / 7.0) AS INTEGER) AS weeks_since_first
FROM d LEFT JOIN ff ON d.user_id = ff.user_id
