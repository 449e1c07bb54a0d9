WITH
-- include: _effects
, val AS (
    SELECT p.user_id, p.rating,
           CASE WHEN q5 < 0.5 THEN 0.5 WHEN q5 > 5 THEN 5.0 ELSE q5 END AS prediction, u.n_u
    FROM preds p LEFT JOIN (SELECT user_id, n_u FROM ut WHERE lam = 0) u ON p.user_id = u.user_id
    WHERE p.split = 'validation'
)
SELECT CASE WHEN n_u = 1 THEN '1' WHEN n_u <= 5 THEN '2-5' WHEN n_u <= 20 THEN '6-20'
            WHEN n_u <= 100 THEN '21-100' WHEN n_u > 100 THEN 'over 100' END AS band,
       count(DISTINCT user_id) AS users, count(*) AS n, sqrt(avg(power(prediction - rating, 2))) AS rmse
FROM val GROUP BY 1
