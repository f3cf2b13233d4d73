-- Both fallback lists of every template user in the form of `served_movies`, and an empty one per strategy.
-- uses: template_requests AS requests, blended_lists, coverage_lists
SELECT model_name, request_id AS user_id, list(movie_id ORDER BY list_rank) AS movie_ids
FROM (
    SELECT 'blended' AS model_name, * FROM blended_lists
    UNION ALL
    SELECT 'popular_genre_coverage', * FROM coverage_lists
)
GROUP BY ALL
UNION ALL
SELECT unnest(['blended', 'popular_genre_coverage']), NULL, []
