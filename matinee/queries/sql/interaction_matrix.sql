-- uses: current_ratings
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id::VARCHAR) - 1 AS user_index, movie_index, rating AS weight
FROM current_ratings
JOIN (SELECT movie_id, row_number() OVER (ORDER BY movie_id::VARCHAR) - 1 AS movie_index FROM movies) USING (movie_id)
