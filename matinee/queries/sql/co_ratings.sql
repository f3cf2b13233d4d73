-- One row per user and pair of movies that the user has rated.
-- uses: current_ratings
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.rating AS x, b.rating AS y
FROM current_ratings AS a JOIN current_ratings AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
