-- uses: judged_movies, judged_ratings
SELECT
    (SELECT count(*) FROM judged_movies) AS movies_input_rows,
    (SELECT count(*) FROM judged_movies WHERE verdict = 'missing') AS movies_rows_removed_missing,
    (SELECT count(*) FROM judged_movies WHERE verdict = 'invalid_movie_id') AS movies_rows_removed_invalid_movie_id,
    (SELECT count(*) FROM judged_movies WHERE verdict = 'duplicate') AS movies_rows_removed_duplicates,
    (SELECT count(*) FROM judged_movies WHERE verdict = 'kept') AS movies_output_rows,
    count(*) AS ratings_input_rows,
    count(*) FILTER (verdict = 'missing') AS ratings_rows_removed_missing,
    count(*) FILTER (verdict = 'invalid_numeric') AS ratings_rows_removed_invalid_numeric,
    count(*) FILTER (verdict = 'invalid_scale') AS ratings_rows_removed_invalid_scale,
    count(*) FILTER (verdict = 'orphan') AS orphan_ratings_removed,
    count(*) FILTER (verdict = 'duplicate') AS duplicate_ratings_removed,
    count(*) FILTER (verdict = 'kept') AS ratings_output_rows,
    orphan_ratings_removed / greatest(ratings_input_rows, 1) AS orphan_ratio,
    duplicate_ratings_removed / greatest(ratings_input_rows, 1) AS duplicate_ratio
FROM judged_ratings
