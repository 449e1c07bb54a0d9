SELECT movie_id, CAST(i AS INTEGER) AS pos, parts[i] AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS parts FROM movies) s,
     generate_series(1, len(parts)) AS t(i)
