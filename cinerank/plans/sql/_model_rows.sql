-- include: _draw_inner
-- Model features; tenure counts from the earlier of the first dates in validation and elsewhere.
, dated3 AS (
    SELECT t.*, DATE '1970-01-01' + CAST(floor(t.ts / 86400) AS INTEGER) AS date_rated FROM three_way t
),
feat3 AS (
    SELECT *, date_rated + 3 - CAST(dayofweek(date_rated + 3) AS INTEGER) AS week_rated,
           CASE WHEN year(date_rated) - release_year < 0 THEN 0 ELSE year(date_rated) - release_year END AS age_rated
    FROM dated3
),
firsts3 AS (
    SELECT user_id, min(date_rated) FILTER (WHERE split <> 'validation') AS f_rest,
           min(date_rated) FILTER (WHERE split = 'validation') AS f_val
    FROM feat3 GROUP BY user_id
),
model_rows AS (
    SELECT f.user_id, f.movie_id, f.rating, f.ts, f.title, f.genres_fixed AS genres, f.genres AS genres_raw,
           f.date_rated, f.release_year, f.age_rated, f.week_rated,
           CASE WHEN fi.f_rest IS NOT NULL AND fi.f_val IS NOT NULL
                THEN CAST(round((f.date_rated - least(fi.f_rest, fi.f_val)) / 7.0) AS INTEGER) END AS weeks_since_first,
           f.split
    FROM feat3 f LEFT JOIN firsts3 fi ON f.user_id = fi.user_id
)
