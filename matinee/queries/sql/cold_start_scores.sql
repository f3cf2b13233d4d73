-- uses: genre_bayesian_scores
WITH unscaled AS (
    SELECT movie_id, coalesce(own.rating_count, 0) AS rating_count,
        coalesce(own.bayesian_score, mean) AS own, avg(coalesce(genres.bayesian_score, mean)) AS trend
    FROM movies
    LEFT JOIN movie_bayesian_scores AS own USING (movie_id)
    LEFT JOIN movie_genres USING (movie_id)
    LEFT JOIN genre_bayesian_scores AS genres USING (genre)
    JOIN (SELECT avg(rating) AS mean FROM current_ratings) ON mean IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT min(own) AS own_low, max(own) - min(own) AS own_span,
        min(trend) AS trend_low, max(trend) - min(trend) AS trend_span
    FROM unscaled
)
SELECT movie_id, rating_count, own AS bayesian_score, trend AS genre_trend_score,
    0.8 * CASE WHEN own_span > 1e-12 THEN (own - own_low) / own_span ELSE 1 END
    + 0.2 * CASE WHEN trend_span > 1e-12 THEN (trend - trend_low) / trend_span ELSE 1 END AS combined_score
FROM unscaled, spans
