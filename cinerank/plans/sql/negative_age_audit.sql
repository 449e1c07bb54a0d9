WITH
-- include: _dates
SELECT count(*) FILTER (WHERE year(date_rated) < release_year) AS n_negative, count(*) AS n_rows
FROM dated
