-- uses: requested_blended_lists, user_histories
SELECT request_id, user_id, coalesce(list(movie_id ORDER BY list_rank) FILTER (movie_id IS NOT NULL), []) AS movie_ids
FROM requests LEFT JOIN user_histories USING (user_id) LEFT JOIN blended_lists USING (request_id)
WHERE top_n > 0 AND coalesce(tier, 'cold') = 'cold'
GROUP BY ALL
