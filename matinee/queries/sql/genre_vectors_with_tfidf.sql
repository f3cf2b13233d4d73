-- uses: movie_indicators, movie_tfidf
SELECT movie_id, feature, 1::DOUBLE AS weight FROM movie_indicators
UNION ALL
SELECT movie_id, 'weight of ' || feature, weight FROM movie_tfidf
