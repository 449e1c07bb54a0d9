WITH
-- include: _tagged
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id ASC) AS INTEGER) AS rank, movie_id, title, genres, avg, n
FROM tagged WHERE n > 60
