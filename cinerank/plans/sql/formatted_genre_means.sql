WITH
-- include: _genre_tags
SELECT genre, round_even(avg, 2) AS avg_rounded, printf('%.2f', round_even(avg, 2)) AS avg_text
FROM genre_stats WHERE genre IS NOT NULL
