-- Every row of `requests` with every catalogue movie that it does not exclude.
-- uses: cold_start_scores
FROM (FROM requests, cold_start_scores WHERE NOT list_contains(offered, movie_id))
ANTI JOIN current_ratings USING (user_id, movie_id)
