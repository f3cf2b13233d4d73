-- The item-neighbour estimate for every row of `wanted_pairs`.
-- uses: current_ratings, similarity_msd
WITH similarities AS (
    SELECT movie_a AS target, movie_b AS rated, similarity FROM similarity_msd
    UNION ALL SELECT movie_b, movie_a, similarity FROM similarity_msd
    UNION ALL SELECT DISTINCT movie_id, movie_id, 1 FROM current_ratings
), histories AS (
    SELECT user_id, movie_id AS rated, rating, count(*) OVER (PARTITION BY user_id) AS size FROM current_ratings
    SEMI JOIN wanted_pairs USING (user_id)
), neighbors AS (
    FROM histories JOIN similarities USING (rated) WHERE size <= 120
    UNION ALL
    FROM histories JOIN similarities USING (rated) WHERE size > 120
    QUALIFY row_number() OVER (PARTITION BY user_id, target ORDER BY round(similarity, 9) DESC, rated) <= 120
), means AS (
    SELECT user_id, target AS movie_id, sum(similarity * rating) / sum(similarity) AS mean, count(*) AS used
    FROM neighbors
    GROUP BY ALL
)
SELECT wanted_pairs.*,
    least(greatest(coalesce(mean, (SELECT avg(rating) FROM current_ratings)), 0.5), 5) AS estimate,
    coalesce(used, 0)::INTEGER AS neighbors_used
FROM wanted_pairs LEFT JOIN means USING (user_id, movie_id)
WHERE EXISTS (FROM current_ratings)
