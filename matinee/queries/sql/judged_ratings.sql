-- Each raw rating line with the first rule that it breaks, or 'kept'.
-- uses: raw_fields, clean_movies
WITH lines AS (
    SELECT line_no, bool_or(missing) AS missing, bool_and(valid) AS valid,
        max(whole) FILTER (column_name = 'user_id') AS user_id,
        max(whole) FILTER (column_name = 'movie_id') AS movie_id,
        max(number) FILTER (column_name = 'rating') AS rating,
        max(whole) FILTER (column_name = 'rated_at') AS rated_at
    FROM raw_fields
    WHERE table_name = 'ratings_raw'
    GROUP BY line_no
), checked AS (
    SELECT lines.*, CASE
        WHEN missing THEN 'missing'
        WHEN NOT valid THEN 'invalid_numeric'
        WHEN NOT coalesce(rating BETWEEN 0 AND 5, false) THEN 'invalid_scale'
        WHEN title IS NULL THEN 'orphan'
    END AS defect
    FROM lines LEFT JOIN clean_movies USING (movie_id)
)
SELECT line_no, user_id, movie_id, rating, rated_at,
    coalesce(defect, CASE WHEN row_number() OVER pair = 1 THEN 'kept' ELSE 'duplicate' END) AS verdict
FROM checked
WINDOW pair AS (PARTITION BY defect, user_id, movie_id ORDER BY rated_at DESC, rating DESC, line_no)
