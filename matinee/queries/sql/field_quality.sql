-- uses: raw_fields
SELECT table_name, column_name,
    count(*) FILTER (missing) AS missing_count,
    count(*) FILTER (NOT missing AND NOT valid) AS invalid_count,
    count(*) FILTER (valid) AS valid_count,
    coalesce(sum(length(text)) FILTER (NOT missing), 0)::BIGINT AS char_count
FROM (
    SELECT 'movies_raw' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name
    UNION ALL
    SELECT 'ratings_raw', unnest(['user_id', 'movie_id', 'rating', 'rated_at'])
)
LEFT JOIN raw_fields USING (table_name, column_name)
GROUP BY ALL
