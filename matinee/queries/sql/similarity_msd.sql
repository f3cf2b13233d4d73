-- uses: co_ratings
SELECT movie_a, movie_b, count(*) AS co_raters, 1 / (1 + avg((x - y) * (x - y))) AS similarity
FROM co_ratings
GROUP BY ALL
