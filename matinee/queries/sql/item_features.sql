-- uses: genre_onehot, genre_tfidf
SELECT movie_id, 'onehot' AS kind, feature, 1::DOUBLE AS weight FROM genre_onehot
UNION ALL
SELECT movie_id, 'tfidf', feature, weight FROM genre_tfidf
UNION ALL
SELECT movie_id, 'year', 'release_year', (year - min(year) OVER ()) / (max(year) OVER () - min(year) OVER ())
FROM (SELECT movie_id, coalesce(release_year, 0) AS year FROM clean_movies)
QUALIFY year > min(year) OVER ()
