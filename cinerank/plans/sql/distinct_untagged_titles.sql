SELECT DISTINCT m.title
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL AND m.genres = '(no genres listed)'
