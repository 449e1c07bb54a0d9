WITH
-- include: _genre_tags
SELECT genre, avg, n,
       CAST(row_number() OVER (ORDER BY avg DESC, genre ASC) AS INTEGER) AS rank_by_avg,
       CAST(row_number() OVER (ORDER BY n DESC, genre ASC) AS INTEGER) AS rank_by_n
FROM genre_stats WHERE genre IS NOT NULL
