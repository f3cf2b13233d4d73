-- uses: movie_bayesian_scores
SELECT movie_id, rating_count, rating_mean, bayesian_score FROM movie_bayesian_scores
