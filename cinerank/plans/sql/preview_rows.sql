SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY r.user_id NULLS FIRST, r.movie_id NULLS FIRST,
                                            r.ts NULLS FIRST, r.rating NULLS FIRST) AS INTEGER) AS rank,
           r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
) WHERE rank <= 6
