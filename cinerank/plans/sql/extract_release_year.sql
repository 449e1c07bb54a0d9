SELECT movie_id, CAST(NULLIF(regexp_extract(title, '\((\d{4})\)', 1), '') AS INTEGER) AS release_year
FROM movies
