-- Catalog lines: one trailing carriage return dropped, split at the first two '::' only.
ml_clean AS (
    SELECT line_no, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
    FROM movie_lines
),
ml_first AS (SELECT line_no, v, strpos(v, '::') AS p1 FROM ml_clean),
ml_rest AS (
    SELECT line_no,
           CASE WHEN p1 = 0 THEN v ELSE substr(v, 1, p1 - 1) END AS f1,
           CASE WHEN p1 = 0 THEN NULL ELSE substr(v, p1 + 2) END AS rest
    FROM ml_first
),
ml_fields AS (
    SELECT line_no, f1,
           CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
           CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
    FROM ml_rest
),
ml_valid AS (
    SELECT line_no, TRY_CAST(f1 AS BIGINT) AS movie_id, title, genres FROM ml_fields
    WHERE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
)
