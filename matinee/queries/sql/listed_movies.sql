-- One row per entry of `served_movies`, and one without a movie for every list.
-- uses: served_movies
SELECT model_name, user_id, unnest(movie_ids) AS movie_id, generate_subscripts(movie_ids, 1) AS place FROM served_movies
UNION ALL
SELECT model_name, user_id, NULL, NULL FROM served_movies
