WITH
-- include: _titles
SELECT rank, title, n, avg, prediction FROM low
