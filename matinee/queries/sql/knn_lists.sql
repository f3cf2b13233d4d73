-- uses: unseen_pairs AS wanted_pairs, knn_estimates
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 9) DESC, movie_id)::INTEGER AS list_rank,
    movie_id, estimate AS score
FROM knn_estimates
QUALIFY list_rank <= 10
