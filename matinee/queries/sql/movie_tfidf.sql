-- The TF-IDF genre features of `movies`.
WITH terms AS (
    SELECT movie_id, lower(regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS term
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
), unscaled AS (
    SELECT movie_id, term,
        count(*) * (ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
    FROM terms
    WHERE term NOT IN ('', '(no genres listed)')
    GROUP BY movie_id, term
)
SELECT movie_id, 'genre_tfidf_' || term AS feature, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM unscaled
