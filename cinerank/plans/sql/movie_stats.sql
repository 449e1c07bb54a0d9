SELECT movie_id, avg(rating) AS avg, count(*) AS n
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id
