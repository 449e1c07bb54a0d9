WITH
-- include: _repair
SELECT movie_id, title, genres FROM repaired
