-- uses: movie_indicators
SELECT movie_id, feature, 1::DOUBLE AS weight FROM movie_indicators
