SELECT rating, count(*) AS n,
       (SELECT avg(rating) FROM ratings WHERE rating IS NOT NULL) AS overall_avg
FROM ratings
WHERE rating IS NOT NULL
GROUP BY rating
