-- uses: new_user_request AS requests, coverage_lists
SELECT list_rank, movie_id, title, genres, score, (
    SELECT count(DISTINCT nullif(regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), ''))::INTEGER
    FROM (SELECT unnest(string_split(genres, '|')) AS piece FROM coverage_lists JOIN movies USING (movie_id))
) AS genres_covered
FROM coverage_lists JOIN movies USING (movie_id)
