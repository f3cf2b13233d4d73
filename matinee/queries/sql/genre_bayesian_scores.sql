-- uses: movie_bayesian_scores, movie_genres
SELECT genre, count(*) AS rating_count, avg(rating) AS rating_mean,
    (sum(rating) + prior_count * global_mean) / (count(*) + prior_count) AS bayesian_score
FROM current_ratings JOIN movie_genres USING (movie_id) JOIN movie_bayesian_scores USING (movie_id)
GROUP BY genre, prior_count, global_mean
