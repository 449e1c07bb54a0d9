-- One row per (rating, genre tag occurrence); NULL genres give one NULL tag.
tags AS (
    SELECT r.movie_id, r.rating,
           unnest(CASE WHEN m.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(m.genres, '|') END) AS genre
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL
),
genre_stats AS (
    SELECT genre, avg(rating) AS avg, count(*) AS n, count(DISTINCT movie_id) AS movies
    FROM tags GROUP BY genre
)
