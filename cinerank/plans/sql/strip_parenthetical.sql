SELECT movie_id, regexp_replace(title, '(?s)\(.*\)', '') AS stripped FROM movies
