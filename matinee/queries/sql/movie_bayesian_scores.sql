-- uses: current_ratings
SELECT *, (rating_count * rating_mean + prior_count * global_mean) / (rating_count + prior_count) AS bayesian_score
FROM (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_mean,
        (SELECT avg(rating) FROM current_ratings) AS global_mean,
        quantile_cont(count(*), 0.6::DOUBLE) OVER () AS prior_count
    FROM current_ratings
    GROUP BY movie_id
)
