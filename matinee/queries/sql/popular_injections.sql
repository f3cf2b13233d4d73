-- uses: injection_requests AS requests, coverage_lists
SELECT model_name, user_id, greatest(len(offered), 1)::INTEGER AS list_rank, offered[-1] AS replaced_movie_id,
    movie_id, score
FROM requests JOIN coverage_lists USING (request_id)
