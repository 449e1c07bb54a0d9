WITH
-- include: _effects
, flags AS (
    SELECT split, rating, least(greatest(q5, 0.5), 5) AS prediction, new_age OR new_week OR new_tenure AS missing,
           unnest([{'feature': 'age_rated', 'new': new_age}, {'feature': 'week_rated', 'new': new_week},
                   {'feature': 'weeks_since_first', 'new': new_tenure},
                   {'feature': 'any', 'new': new_age OR new_week OR new_tenure}]) AS x
    FROM preds WHERE split <> 'train'
)
SELECT split, x.feature, count(*) AS n, count(*) FILTER (WHERE x.new) AS unseen,
       sqrt(avg(power(prediction - rating, 2)) FILTER (WHERE NOT missing)) AS rmse
FROM flags GROUP BY split, x.feature
