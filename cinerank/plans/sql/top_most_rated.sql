WITH
-- include: _titles
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS FIRST) AS INTEGER) AS rank, title, n, avg, prediction
               FROM titles) x WHERE rank <= 10
