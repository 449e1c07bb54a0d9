-- Ratings with UTC date, nearest-Sunday week and the catalog fields (raw and derived).
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
           DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER) AS date_rated,
           CAST(NULLIF(regexp_extract(m.title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
dated AS (
    SELECT *,
           date_rated + 3 - CAST(dayofweek(date_rated + 3) AS INTEGER) AS week_rated,
           CASE WHEN year(date_rated) - release_year < 0 THEN 0
                ELSE year(date_rated) - release_year END AS age_rated
    FROM rated
)
