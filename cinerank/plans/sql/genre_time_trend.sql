WITH tags AS (
    SELECT r.rating,
           year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS year_rated,
           unnest(CASE WHEN m.genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(m.genres, '|') END) AS genre
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
    WHERE r.rating IS NOT NULL
)
SELECT genre, year_rated, avg(rating) AS avg, count(*) AS n FROM tags GROUP BY genre, year_rated
