WITH
-- include: _movie_lines
SELECT line_no, movie_id, title, genres FROM ml_valid
