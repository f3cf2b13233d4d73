-- uses: fallback_candidates, movie_genres
WITH overlapping AS (
    SELECT *, coalesce(len(list_intersect(preferences, genres)), 0) AS overlap,
        min(overlap) OVER (PARTITION BY request_id) AS low, max(overlap) OVER (PARTITION BY request_id) AS high
    FROM fallback_candidates
    LEFT JOIN (SELECT movie_id, list(lower(genre)) AS genres FROM movie_genres GROUP BY ALL) USING (movie_id)
), scored AS (
    SELECT *, CASE
        WHEN len(preferences) = 0 THEN combined_score
        ELSE 0.9 * combined_score + 0.1 * coalesce((overlap - low) / nullif(high - low, 0), 1)
    END AS score
    FROM overlapping
)
SELECT request_id, row_number() OVER best::INTEGER AS list_rank, movie_id, score
FROM scored
WINDOW best AS (
    PARTITION BY request_id ORDER BY round(score, 9) DESC, round(bayesian_score, 9) DESC, rating_count DESC, movie_id
)
QUALIFY list_rank <= top_n
