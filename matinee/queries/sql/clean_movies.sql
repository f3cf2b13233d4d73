-- uses: judged_movies
SELECT judged.movie_id, title,
    CASE WHEN field.missing THEN '(no genres listed)' ELSE genres END AS genres,
    nullif(regexp_extract(title, '\((\d{4})\)[\s\v\x{85}\pZ]*$', 1), '')::INTEGER AS release_year,
    regexp_replace(
        regexp_replace(title, '\(\d{4}\)[\s\v\x{85}\pZ]*$', ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
    ) AS title_clean
FROM judged_movies AS judged
JOIN movies_raw USING (line_no)
JOIN raw_fields AS field USING (line_no)
WHERE verdict = 'kept' AND column_name = 'genres'
