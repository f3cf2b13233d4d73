-- uses: co_ratings
SELECT movie_a, movie_b, count(*) AS co_raters,
    coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0) AS similarity
FROM co_ratings
GROUP BY ALL
