SELECT user_id, movie_id, ts, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS date_rated
FROM ratings
