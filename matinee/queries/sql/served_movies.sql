-- Each served list as an array of its first ten movies.
SELECT model_name, user_id, coalesce(list(movie_id ORDER BY slot) FILTER (movie_id IS NOT NULL), [])[:10] AS movie_ids
FROM served_lists
GROUP BY ALL
