WITH
-- include: _combos
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY avg DESC, genres ASC) AS INTEGER) AS rank, genres, avg, n, movies
    FROM combos
) WHERE rank <= 10
