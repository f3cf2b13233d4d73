-- uses: listed_movies, movie_cosines
WITH entries AS (
    SELECT model_name, user_id, place, genres FROM listed_movies JOIN movies USING (movie_id)
), measured AS (
    SELECT model_name, user_id, avg(coalesce(cosine, 0)) AS similarity
    FROM entries
    JOIN entries AS other (model_name, user_id, other_place, other_genres) USING (model_name, user_id)
    LEFT JOIN movie_cosines USING (genres, other_genres)
    WHERE place < other_place
    GROUP BY ALL
)
SELECT model_name, count(similarity) AS measured_lists,
    coalesce(avg(similarity), 0) AS intra_list_similarity_at_k,
    greatest(1 - intra_list_similarity_at_k, 0) AS diversity_at_k
FROM served_movies LEFT JOIN measured USING (model_name, user_id)
GROUP BY model_name
