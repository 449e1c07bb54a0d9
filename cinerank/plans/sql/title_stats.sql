SELECT m.title, avg(r.rating) AS avg, count(*) AS n
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY m.title
