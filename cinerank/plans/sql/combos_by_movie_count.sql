WITH
-- include: _combos
SELECT CAST(row_number() OVER (ORDER BY movies DESC, genres ASC) AS INTEGER) AS rank, genres, movies, avg, n
FROM combos
