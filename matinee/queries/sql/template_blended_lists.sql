-- uses: template_requests AS requests, blended_lists
SELECT request_id AS user_id, list_rank, movie_id, score FROM blended_lists
