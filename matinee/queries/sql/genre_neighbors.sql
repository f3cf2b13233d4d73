-- uses: genre_onehot
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM genre_onehot
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) / sqrt(a.size * b.size) AS similarity
    FROM sized AS a JOIN sized AS b ON a.feature = b.feature AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id)::INTEGER AS list_rank,
    other_movie_id, similarity
FROM pairs
QUALIFY list_rank <= 10
