-- uses: current_holdout AS wanted_pairs, knn_estimates
SELECT user_id, movie_id, rating AS true_rating, estimate AS predicted_rating, neighbors_used FROM knn_estimates
