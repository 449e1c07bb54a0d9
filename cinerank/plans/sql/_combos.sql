combos AS (
    SELECT m.genres, avg(r.rating) AS avg, count(*) AS n, count(DISTINCT r.movie_id) AS movies
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL AND m.genres IS NOT NULL
    GROUP BY m.genres
)
