tagged AS (
    SELECT m.movie_id, m.title, m.genres, avg(r.rating) AS avg, count(*) AS n
    FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL AND strpos(m.genres, 'IMAX') > 0
    GROUP BY m.movie_id, m.title, m.genres
)
