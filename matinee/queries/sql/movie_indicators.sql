-- The 0/1 genre features of `movies`.
SELECT DISTINCT movie_id, 'genre_' || piece AS feature
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
WHERE piece <> ''
