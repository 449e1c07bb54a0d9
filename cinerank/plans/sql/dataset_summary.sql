SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS movies,
       count(*) AS n,
       avg(rating) AS avg
FROM ratings
WHERE rating IS NOT NULL
