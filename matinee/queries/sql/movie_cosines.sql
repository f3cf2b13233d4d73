-- The cosine of every two `genres` texts that share a feature.
-- uses: genre_vectors
WITH units AS (
    SELECT genres, feature, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS weight
    FROM genre_vectors JOIN (SELECT genres, min(movie_id) AS movie_id FROM movies GROUP BY ALL) USING (movie_id)
)
SELECT a.genres, b.genres AS other_genres, sum(a.weight * b.weight) AS cosine
FROM units AS a JOIN units AS b USING (feature)
GROUP BY ALL
