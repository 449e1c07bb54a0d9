SELECT movie_id,
       regexp_replace(regexp_replace(title, '\(\d{4}\)$', ''),
                      '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS name
FROM movies
