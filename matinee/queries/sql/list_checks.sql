-- uses: listed_movies, current_ratings
SELECT model_name, user_id,
    count(movie_id)::INTEGER AS list_length,
    (count(movie_id) - count(DISTINCT movie_id))::INTEGER AS repeat_count,
    count(DISTINCT movie_id) FILTER (rating IS NOT NULL)::INTEGER AS seen_count,
    count(DISTINCT movie_id) FILTER (title IS NULL)::INTEGER AS unknown_count,
    seen_count = 0 AS passed
FROM listed_movies LEFT JOIN movies USING (movie_id) LEFT JOIN current_ratings USING (user_id, movie_id)
GROUP BY model_name, user_id
