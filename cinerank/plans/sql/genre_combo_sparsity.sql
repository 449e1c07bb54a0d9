WITH c AS (
    SELECT m.genres, count(*) AS n, count(DISTINCT r.movie_id) AS movies
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL
    GROUP BY m.genres
)
SELECT count(*) AS combos, min(movies) AS min_movies, max(movies) AS max_movies,
       min(n) AS min_n, max(n) AS max_n,
       count(*) FILTER (WHERE movies < 5) AS few_movies,
       count(*) FILTER (WHERE n < 50) AS few_ratings
FROM c
