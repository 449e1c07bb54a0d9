SELECT (SELECT avg(a) FROM (SELECT avg(rating) AS a FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)) AS movie_mean,
       (SELECT avg(a) FROM (SELECT avg(rating) AS a FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)) AS user_mean
