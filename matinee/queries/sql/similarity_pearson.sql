-- uses: co_ratings
SELECT movie_a, movie_b, count(*) AS co_raters,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) >= 1e-9 THEN corr(x, y) ELSE 0 END AS similarity
FROM co_ratings
GROUP BY ALL
