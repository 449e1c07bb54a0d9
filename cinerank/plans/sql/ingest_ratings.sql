WITH
-- include: _rating_lines
SELECT line_no, user_id, movie_id, rating, ts FROM rl_valid
