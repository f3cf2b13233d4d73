-- uses: listed_movies, movie_bayesian_scores
SELECT model_name, count(movie_id) AS entry_count, coalesce(
    avg(-log2(coalesce(rating_count, 1) / (SELECT nullif(count(*), 0) FROM current_ratings))) FILTER (place > 0), 0
) AS novelty_at_k
FROM listed_movies LEFT JOIN movie_bayesian_scores USING (movie_id)
GROUP BY model_name
