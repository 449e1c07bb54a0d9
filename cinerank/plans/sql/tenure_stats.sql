WITH
-- include: _dates
, kept AS (SELECT user_id, rating, date_rated FROM dated WHERE rating IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT user_id, min(date_rated) AS first_rated FROM kept GROUP BY user_id)
SELECT CAST(k.date_rated - f.first_rated AS INTEGER) AS days_since_first, avg(k.rating) AS avg, count(*) AS n
FROM kept k JOIN firsts f ON k.user_id = f.user_id
GROUP BY 1
