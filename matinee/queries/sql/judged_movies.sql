-- Each raw movie line with the first rule that it breaks, or 'kept'.
-- uses: raw_fields
WITH lines AS (
    SELECT line_no,
        bool_or(missing AND column_name <> 'genres') AS missing,
        max(whole) FILTER (column_name = 'movie_id') AS movie_id
    FROM raw_fields
    WHERE table_name = 'movies_raw'
    GROUP BY line_no
)
SELECT line_no, movie_id, CASE
    WHEN missing THEN 'missing'
    WHEN movie_id IS NULL THEN 'invalid_movie_id'
    WHEN row_number() OVER (PARTITION BY missing, movie_id ORDER BY line_no) > 1 THEN 'duplicate'
    ELSE 'kept'
END AS verdict
FROM lines
