-- uses: listed_movies, movie_bayesian_scores
SELECT *, covered_movies / greatest(catalog_movies, 1) AS item_coverage_at_k
FROM (
    SELECT model_name, count(DISTINCT movie_id) FILTER (rating_count > 0) AS covered_movies,
        (SELECT count(*) FROM movie_bayesian_scores) AS catalog_movies
    FROM listed_movies LEFT JOIN movie_bayesian_scores USING (movie_id)
    GROUP BY model_name
)
