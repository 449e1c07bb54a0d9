-- The two catalog repairs: the no-genre marker becomes Drama; five ids lose their first '|IMAX'.
marked AS (
    SELECT movie_id, title, genres AS raw_genres,
           CASE WHEN genres = '(no genres listed)' THEN 'Drama' ELSE genres END AS g
    FROM movies
),
repaired AS (
    SELECT movie_id, title, raw_genres,
           CASE WHEN movie_id IN (8965, 54001, 58559, 62999, 3159) AND strpos(g, '|IMAX') > 0
                THEN substr(g, 1, strpos(g, '|IMAX') - 1) || substr(g, strpos(g, '|IMAX') + 5)
                ELSE g END AS genres
    FROM marked
)
