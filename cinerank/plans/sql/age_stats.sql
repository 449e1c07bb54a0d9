WITH
-- include: _dates
SELECT age_rated, avg(rating) AS avg, count(*) AS n
FROM dated WHERE rating IS NOT NULL
GROUP BY age_rated
