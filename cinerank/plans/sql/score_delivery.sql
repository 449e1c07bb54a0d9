WITH
-- include: _effects
,
-- include: _rating_lines
,
-- include: _movie_lines
, delivered AS (
    SELECT movie_id, title, genres FROM ml_valid QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
),
described AS (
    SELECT * FROM delivered
    UNION ALL SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM delivered)
),
marked_all AS (
    SELECT movie_id, title, CASE WHEN genres = '(no genres listed)' THEN 'Drama' ELSE genres END AS g FROM described
),
line_rows AS (
    SELECT l.*, CAST(NULLIF(regexp_extract(m.title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year,
           CASE WHEN l.movie_id IN (8965, 54001, 58559, 62999, 3159) AND strpos(g, '|IMAX') > 0
                THEN substr(g, 1, strpos(g, '|IMAX') - 1) || substr(g, strpos(g, '|IMAX') + 5) ELSE g END AS genres,
           DATE '1970-01-01' + CAST(floor(l.ts / 86400) AS INTEGER) AS d
    FROM rl_valid l LEFT JOIN marked_all m ON l.movie_id = m.movie_id
),
line_features AS (
    SELECT l.*, d + 3 - CAST(dayofweek(d + 3) AS INTEGER) AS week_rated, greatest(year(d) - release_year, CASE WHEN release_year IS NOT NULL THEN 0 END) AS age_rated,
           CASE WHEN f.f_rest IS NOT NULL AND f.f_val IS NOT NULL
                THEN CAST(round_even((d - least(f.f_rest, f.f_val)) / 7.0, 0) AS INTEGER) END AS weeks_since_first
    FROM line_rows l LEFT JOIN firsts3 f ON l.user_id = f.user_id
)
SELECT l.line_no, l.user_id, l.movie_id, l.ts, l.rating,
       least(greatest(mu.mu + coalesce(b_movie, 0) + coalesce(b_user, 0) + coalesce(b_year, 0) + coalesce(b_age, 0)
             + coalesce(b_week, 0) + coalesce(b_tenure, 0) + coalesce(b_genres, 0), 0.5), 5) AS prediction,
       l.user_id IN (SELECT user_id FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL AND user_id IS NOT NULL) AS known_user,
       l.movie_id IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL) AS known_movie
FROM line_features l CROSS JOIN mu
     LEFT JOIN bm ON l.movie_id = bm.movie_id
     LEFT JOIN bu ON l.user_id = bu.user_id
     LEFT JOIN e_year ey ON l.release_year IS NOT DISTINCT FROM ey.release_year
     LEFT JOIN e_age ea ON l.age_rated IS NOT DISTINCT FROM ea.age_rated
     LEFT JOIN e_week ew ON l.week_rated IS NOT DISTINCT FROM ew.week_rated
     LEFT JOIN e_tenure et ON l.weeks_since_first IS NOT DISTINCT FROM et.weeks_since_first
     LEFT JOIN e_genres eg ON l.genres IS NOT DISTINCT FROM eg.genres
