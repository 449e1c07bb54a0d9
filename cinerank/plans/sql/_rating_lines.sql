-- Rating lines: one trailing carriage return dropped, split on '::', fields trimmed of spaces and tabs.
rl_parts AS (
    SELECT line_no, value,
           string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, '::') AS p
    FROM rating_lines
),
rl_fields AS (
    SELECT line_no, value, len(p) AS nf,
           trim(p[1], ' ' || chr(9)) AS f1, trim(p[2], ' ' || chr(9)) AS f2,
           trim(p[3], ' ' || chr(9)) AS f3, trim(p[4], ' ' || chr(9)) AS f4
    FROM rl_parts
),
rl_typed AS (
    SELECT line_no, value, nf,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts
    FROM rl_fields
),
rl_valid AS (
    SELECT line_no, user_id, movie_id, rating, ts FROM rl_typed
    WHERE nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2
)
