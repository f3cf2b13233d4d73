-- uses: listed_movies, movie_cosines, current_ratings
WITH nearest AS (
    SELECT model_name, user_id, place, 1 - max(coalesce(cosine, 0)) AS distance
    FROM listed_movies
    JOIN movies USING (movie_id)
    JOIN (SELECT user_id, genres AS other_genres FROM current_ratings JOIN movies USING (movie_id)) USING (user_id)
    LEFT JOIN movie_cosines USING (genres, other_genres)
    GROUP BY ALL
)
SELECT model_name, count(distance) AS measured_lists,
    coalesce(avg(distance), 0) AS item_to_history_distance_at_k, item_to_history_distance_at_k AS serendipity_at_k
FROM served_movies
LEFT JOIN (SELECT model_name, user_id, avg(distance) AS distance FROM nearest GROUP BY ALL) USING (model_name, user_id)
GROUP BY model_name
