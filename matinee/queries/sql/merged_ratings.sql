-- uses: current_ratings, kept_ratings
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER pair = 2 THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT user_id, movie_id, rating, rated_at, true AS is_stored FROM current_ratings
    UNION ALL
    SELECT *, false FROM kept_ratings
)
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating DESC, is_stored DESC) = 1
