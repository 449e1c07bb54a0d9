-- include: _model_rows
-- Staged effects: movie and user (lambda), then five plain-mean stages on the residual.
, train AS (SELECT * FROM model_rows WHERE split = 'train'),
mu AS (SELECT avg(rating) AS mu FROM train),
mt AS (SELECT t.movie_id, sum(t.rating - mu.mu) AS s_m, count(*) AS n_m FROM train t CROSS JOIN mu GROUP BY t.movie_id),
lambdas AS (SELECT CAST(1 + 0.25 * i AS DOUBLE) AS lam FROM range(21) r(i)),
all_lambdas AS (SELECT lam FROM lambdas UNION ALL SELECT CAST(0 AS DOUBLE)),
ut AS (
    SELECT t.user_id, l.lam, count(*) AS n_u, sum(t.rating - mu.mu - m.s_m / (m.n_m + l.lam)) AS s_u
    FROM train t CROSS JOIN mu CROSS JOIN all_lambdas l JOIN mt m ON t.movie_id = m.movie_id
    GROUP BY t.user_id, l.lam
),
sweep AS (
    SELECT l.lam AS "lambda",
           sqrt(avg(power(mu.mu + coalesce(m.s_m / (m.n_m + l.lam), 0) + coalesce(u.s_u / (u.n_u + l.lam), 0) - t.rating, 2))) AS rmse
    FROM (SELECT * FROM model_rows WHERE split = 'test') t
         CROSS JOIN lambdas l CROSS JOIN mu
         LEFT JOIN mt m ON t.movie_id = m.movie_id
         LEFT JOIN ut u ON t.user_id = u.user_id AND u.lam = l.lam
    GROUP BY l.lam
),
best AS (
    SELECT "lambda" AS lam, rmse FROM sweep
    ORDER BY round(rmse, 11 - CAST(floor(log10(rmse)) AS INTEGER)), "lambda" LIMIT 1
),
bm AS (SELECT mt.movie_id, mt.s_m / (mt.n_m + best.lam) AS b_movie, mt.n_m AS n FROM mt CROSS JOIN best),
bu AS (SELECT ut.user_id, ut.s_u / (ut.n_u + best.lam) AS b_user, ut.n_u AS n FROM ut JOIN best ON ut.lam = best.lam),
r2 AS (
    SELECT t.*, t.rating - mu.mu - coalesce(m.s_m / (m.n_m + best.lam), 0) - coalesce(u.s_u / (u.n_u + best.lam), 0) AS r
    FROM train t CROSS JOIN mu CROSS JOIN best
         LEFT JOIN mt m ON t.movie_id = m.movie_id
         LEFT JOIN ut u ON t.user_id = u.user_id AND u.lam = best.lam
),
e_year AS (SELECT release_year, avg(r) AS b_year, count(*) AS n FROM r2 GROUP BY release_year),
r3 AS (SELECT x.*, x.r - coalesce(e.b_year, 0) AS r3 FROM r2 x LEFT JOIN e_year e ON x.release_year IS NOT DISTINCT FROM e.release_year),
e_age AS (SELECT age_rated, avg(r3) AS b_age, count(*) AS n FROM r3 GROUP BY age_rated),
r4 AS (SELECT x.*, x.r3 - coalesce(e.b_age, 0) AS r4 FROM r3 x LEFT JOIN e_age e ON x.age_rated IS NOT DISTINCT FROM e.age_rated),
e_week AS (SELECT week_rated, avg(r4) AS b_week, count(*) AS n FROM r4 GROUP BY week_rated),
r5 AS (SELECT x.*, x.r4 - coalesce(e.b_week, 0) AS r5 FROM r4 x LEFT JOIN e_week e ON x.week_rated IS NOT DISTINCT FROM e.week_rated),
e_tenure AS (SELECT weeks_since_first, avg(r5) AS b_tenure, count(*) AS n FROM r5 GROUP BY weeks_since_first),
r6 AS (SELECT x.*, x.r5 - coalesce(e.b_tenure, 0) AS r6 FROM r5 x LEFT JOIN e_tenure e ON x.weeks_since_first IS NOT DISTINCT FROM e.weeks_since_first),
e_genres AS (SELECT genres, avg(r6) AS b_genres, count(*) AS n FROM r6 GROUP BY genres),
-- Every row with every effect (0 where unseen) and the model predictions.
scored AS (
    SELECT t.user_id, t.movie_id, t.ts, t.rating, t.title, t.genres, t.split, mu.mu,
           ea.n IS NULL AS new_age, ew.n IS NULL AS new_week, et.n IS NULL AS new_tenure,
           coalesce(m0.s_m / (m0.n_m + 0.0), 0) AS bm0,
           coalesce(u0.s_u / (u0.n_u + 0.0), 0) AS bu0,
           coalesce(bm.b_movie, 0) AS b_movie, coalesce(bu.b_user, 0) AS b_user,
           coalesce(ey.b_year, 0) AS b_year, coalesce(ea.b_age, 0) AS b_age, coalesce(ew.b_week, 0) AS b_week,
           coalesce(et.b_tenure, 0) AS b_tenure, coalesce(eg.b_genres, 0) AS b_genres
    FROM model_rows t CROSS JOIN mu
         LEFT JOIN mt m0 ON t.movie_id = m0.movie_id
         LEFT JOIN (SELECT * FROM ut WHERE lam = 0) u0 ON t.user_id = u0.user_id
         LEFT JOIN bm ON t.movie_id = bm.movie_id
         LEFT JOIN bu ON t.user_id = bu.user_id
         LEFT JOIN e_year ey ON t.release_year IS NOT DISTINCT FROM ey.release_year
         LEFT JOIN e_age ea ON t.age_rated IS NOT DISTINCT FROM ea.age_rated
         LEFT JOIN e_week ew ON t.week_rated IS NOT DISTINCT FROM ew.week_rated
         LEFT JOIN e_tenure et ON t.weeks_since_first IS NOT DISTINCT FROM et.weeks_since_first
         LEFT JOIN e_genres eg ON t.genres IS NOT DISTINCT FROM eg.genres
),
preds AS (
    SELECT *,
           mu + bm0 AS p1,
           mu + bm0 + bu0 AS p2,
           mu + b_movie + b_user AS q0,
           mu + b_movie + b_user + b_year AS q1,
           mu + b_movie + b_user + b_year + b_age AS q2,
           mu + b_movie + b_user + b_year + b_age + b_week AS q3,
           mu + b_movie + b_user + b_year + b_age + b_week + b_tenure AS q4,
           mu + b_movie + b_user + b_year + b_age + b_week + b_tenure + b_genres AS q5
    FROM scored
)
