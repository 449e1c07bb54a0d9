-- include: _repair
-- Every rating with all model features; tenure from the user's first date over all rows.
, feat_rows AS (
    SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
           DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER) AS date_rated,
           CAST(NULLIF(regexp_extract(m.title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year
    FROM ratings r LEFT JOIN repaired m ON r.movie_id = m.movie_id
),
feat_firsts AS (SELECT user_id, min(date_rated) AS first_rated FROM feat_rows WHERE ts IS NOT NULL GROUP BY user_id),
features AS (
    SELECT x.user_id, x.movie_id, x.rating, x.ts, x.title, x.genres, x.date_rated, x.release_year,
           CASE WHEN year(x.date_rated) - x.release_year < 0 THEN 0 ELSE year(x.date_rated) - x.release_year END AS age_rated,
           x.date_rated + 3 - CAST(dayofweek(x.date_rated + 3) AS INTEGER) AS week_rated,
           CAST(round((x.date_rated - f.first_rated) / 7.0) AS INTEGER) AS weeks_since_first
    FROM feat_rows x LEFT JOIN feat_firsts f ON x.user_id = f.user_id
)
