-- include: _features_all
, mrows AS (SELECT * FROM features WHERE rating IS NOT NULL),
mmu AS (SELECT avg(rating) AS mu FROM mrows),
levels AS (
    SELECT 'movie_id' AS feature, CAST(movie_id AS VARCHAR) AS level, rating FROM mrows
    UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), rating FROM mrows
    UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR), rating FROM mrows
    UNION ALL SELECT 'age_rated', CAST(age_rated AS VARCHAR), rating FROM mrows
    UNION ALL SELECT 'week_rated', CAST(week_rated AS VARCHAR), rating FROM mrows
    UNION ALL SELECT 'weeks_since_first', CAST(weeks_since_first AS VARCHAR), rating FROM mrows
    UNION ALL SELECT 'genres', genres, rating FROM mrows
),
marginal AS (
    SELECT l.feature, l.level, avg(l.rating - mmu.mu) AS effect, count(*) AS n
    FROM levels l CROSS JOIN mmu GROUP BY l.feature, l.level
)
