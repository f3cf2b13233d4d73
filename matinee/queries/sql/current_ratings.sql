SELECT user_id, movie_id, rating, rated_at, count(*) OVER pair - 1 AS superseded_rows
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0 AND 5
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating DESC) = 1
