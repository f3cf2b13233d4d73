-- Per model and user: hits, relevant rows, and the achieved and ideal discounted gain of the first ten.
-- uses: usable_predictions
SELECT model_name, user_id,
    count(*) FILTER (true_rating >= 4 AND place <= 10) AS hits,
    count(*) FILTER (true_rating >= 4) AS relevant,
    sum(gain / log2(place + 1)) FILTER (place <= 10) AS achieved,
    sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal
FROM (
    SELECT *, pow(2, greatest(true_rating - 3, 0)) - 1 AS gain,
        row_number() OVER (list ORDER BY predicted_score DESC, movie_id, true_rating DESC) AS place,
        row_number() OVER (list ORDER BY true_rating DESC) AS ideal_place
    FROM usable_predictions
    WINDOW list AS (PARTITION BY model_name, user_id)
)
GROUP BY ALL
