SELECT user_id, min(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS first_rated
FROM ratings WHERE ts IS NOT NULL
GROUP BY user_id
