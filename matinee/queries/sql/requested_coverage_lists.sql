-- uses: distinct_requests AS requests, coverage_lists
SELECT * FROM coverage_lists
