WITH per_user AS (
    SELECT user_id, count(*) AS c, sum(rating) AS s FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
),
banded AS (
    SELECT CASE WHEN c = 1 THEN '1' WHEN c <= 5 THEN '2-5' WHEN c <= 20 THEN '6-20'
                WHEN c <= 100 THEN '21-100' ELSE 'over 100' END AS band, c, s
    FROM per_user
)
SELECT band, count(*) AS users, sum(c) AS n, sum(c) / (SELECT sum(c) FROM per_user) AS share, sum(s) / sum(c) AS avg
FROM banded GROUP BY band
