WITH
-- include: _repair
, rows_tagged AS (
    SELECT r.movie_id, r.rating, m.title, m.raw_genres, m.genres
    FROM ratings r JOIN repaired m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL AND strpos(m.raw_genres, 'IMAX') > 0
)
SELECT count(DISTINCT title) AS titles,
       count(DISTINCT raw_genres) AS combos,
       avg(rating) FILTER (WHERE strpos(genres, 'IMAX') > 0) AS avg_after,
       count(DISTINCT movie_id) FILTER (WHERE strpos(genres, 'IMAX') > 0) AS movies_after,
       count(*) FILTER (WHERE strpos(genres, 'IMAX') > 0) AS n_after
FROM rows_tagged
