SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
