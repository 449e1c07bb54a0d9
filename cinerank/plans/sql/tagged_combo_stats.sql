WITH
-- include: _tagged
SELECT genres, count(*) AS observations, sum(n) AS n, avg(avg) AS average
FROM tagged GROUP BY genres
