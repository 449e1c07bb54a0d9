-- include: _effects
, titled AS (
    SELECT regexp_replace(regexp_replace(title, '\(\d{4}\)$', ''),
                          '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS title,
           rating, CASE WHEN q5 < 0.5 THEN 0.5 WHEN q5 > 5 THEN 5.0 ELSE q5 END AS prediction
    FROM preds WHERE split = 'validation'
),
titles AS (SELECT title, count(*) AS n, avg(rating) AS avg, avg(prediction) AS prediction FROM titled GROUP BY title),
low AS (
    SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg DESC, title ASC NULLS FIRST) AS INTEGER) AS rank,
                          regexp_replace(title, '(?s)\(.*\)', '') AS title, n, avg, prediction
                   FROM titles WHERE n > 100 AND n < 1000 AND avg < 3) x WHERE rank <= 10
),
niche AS (
    SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg DESC, title ASC NULLS FIRST) AS INTEGER) AS rank,
                          regexp_replace(title, '(?s)\(.*\)', '') AS title, n, avg, prediction
                   FROM titles WHERE n > 50 AND n < 100) x WHERE rank <= 10
)
