-- One row per text field of the raw delivery, read as a number where it is one.
WITH fields AS (
    SELECT 'movies_raw' AS table_name, line_no,
        unnest(['movie_id', 'title', 'genres']) AS column_name, unnest([movie_id, title, genres]) AS text
    FROM movies_raw
    UNION ALL
    SELECT 'ratings_raw', line_no,
        unnest(['user_id', 'movie_id', 'rating', 'rated_at']), unnest([user_id, movie_id, rating, rated_at])
    FROM ratings_raw
)
SELECT *,
    text IS NULL OR text IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS missing,
    nullif(regexp_extract(text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1), '') AS digits,
    TRY_CAST(digits AS DOUBLE) AS number,
    TRY_CAST(trunc(TRY_CAST(digits AS DECIMAL(38, 15))) AS BIGINT) AS whole,
    NOT missing AND CASE
        WHEN column_name IN ('user_id', 'movie_id') THEN whole IS NOT NULL
        WHEN column_name = 'rating' THEN digits IS NOT NULL
        WHEN column_name = 'rated_at' THEN coalesce(abs(number) <= 9e9, false)
        ELSE true
    END AS valid
FROM fields
