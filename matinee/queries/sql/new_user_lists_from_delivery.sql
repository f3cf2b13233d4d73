-- uses: kept_ratings AS current_ratings, clean_movies AS movies, new_user_request AS requests
-- uses: blended_lists, coverage_lists
SELECT strategy, list_rank, movie_id, score, title_clean, release_year
FROM (
    SELECT 'blended' AS strategy, * FROM blended_lists
    UNION ALL
    SELECT 'popular_genre_coverage', * FROM coverage_lists
)
JOIN clean_movies USING (movie_id)
