WITH
-- include: _marginal
, ranges AS (
    SELECT feature, min(effect) AS lo,
           (max(effect) - min(effect)) / (CASE WHEN feature IN ('movie_id', 'user_id') THEN 10 ELSE 15 END - 1) AS w
    FROM marginal GROUP BY feature
),
binned AS (
    SELECT m.feature, r.w, r.lo,
           CAST(CASE WHEN r.w = 0 THEN 0 ELSE ceil(m.effect / r.w - 0.5) END AS BIGINT) AS bin
    FROM marginal m JOIN ranges r ON m.feature = r.feature
)
SELECT feature, bin, CASE WHEN w = 0 THEN lo ELSE bin * w END AS centre, count(*) AS count
FROM binned GROUP BY feature, bin, w, lo
