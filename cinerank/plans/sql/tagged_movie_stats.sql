WITH
-- include: _tagged
SELECT movie_id, title, genres, avg, n FROM tagged
