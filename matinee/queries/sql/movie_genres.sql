-- The distinct trimmed genre names of each of `movies`.
SELECT DISTINCT movie_id, regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres <> '(no genres listed)')
WHERE genre <> ''
