-- uses: distinct_requests AS requests, blended_lists
SELECT * FROM blended_lists
