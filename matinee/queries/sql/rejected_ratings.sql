-- uses: judged_ratings
SELECT ratings_raw.*, verdict AS reason
FROM ratings_raw JOIN judged_ratings USING (line_no)
WHERE verdict <> 'kept'
