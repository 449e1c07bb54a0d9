WITH
-- include: _rating_lines
,
all_rows AS (
    SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL SELECT user_id, movie_id, rating FROM rl_valid
),
mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM all_rows),
movie AS (
    SELECT movie_id, sum(rating - mu) / (count(*) + 4.75) AS b, count(*) AS n FROM all_rows, mean GROUP BY movie_id
),
person AS (
    SELECT user_id, sum(rating - mu - b) / (count(*) + 4.75) AS b, count(*) AS n
    FROM all_rows JOIN movie USING (movie_id), mean GROUP BY user_id
)
SELECT 'mu' AS feature, NULL::BIGINT AS id, mu AS expected, n FROM mean
UNION ALL SELECT 'movie_id', movie_id, mu + movie.b, movie.n FROM movie, mean
UNION ALL SELECT 'user_id', user_id, mu + person.b, person.n FROM person, mean
