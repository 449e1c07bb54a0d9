WITH
-- include: _genre_tags
SELECT genre, avg, n, movies FROM genre_stats
