-- uses: fallback_candidates, movie_genres
WITH popular AS (
    SELECT request_id, top_n, movie_id, rating_count::DOUBLE AS score, row_number() OVER (
        PARTITION BY request_id ORDER BY rating_count DESC, round(bayesian_score, 9) DESC, movie_id
    ) AS place
    FROM fallback_candidates
), picks AS (
    SELECT request_id, min(place) AS place, true AS picked
    FROM popular JOIN movie_genres USING (movie_id)
    GROUP BY request_id, genre
    UNION
    SELECT request_id, place, true FROM popular ANTI JOIN movie_genres USING (movie_id)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY picked NULLS LAST, place)::INTEGER AS list_rank,
    movie_id, score
FROM popular LEFT JOIN picks USING (request_id, place)
QUALIFY list_rank <= top_n
