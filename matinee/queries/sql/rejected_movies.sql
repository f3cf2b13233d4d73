-- uses: judged_movies
SELECT line_no, movies_raw.movie_id, verdict AS reason
FROM movies_raw JOIN judged_movies USING (line_no)
WHERE verdict <> 'kept'
