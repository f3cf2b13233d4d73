-- uses: listed_movies
SELECT model_name, user_id,
    titles[1] AS recommendation1, titles[2] AS recommendation2, titles[3] AS recommendation3,
    titles[4] AS recommendation4, titles[5] AS recommendation5, titles[6] AS recommendation6,
    titles[7] AS recommendation7, titles[8] AS recommendation8, titles[9] AS recommendation9,
    titles[10] AS recommendation10
FROM (
    SELECT model_name, user_id,
        list(coalesce(title, 'movieId=' || movie_id || ' (title unavailable)') ORDER BY place NULLS LAST) AS titles
    FROM listed_movies LEFT JOIN movies USING (movie_id)
    GROUP BY ALL
)
