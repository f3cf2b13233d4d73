-- Each list request once, in the form that the fallback statements take as `requests`.
SELECT DISTINCT request_id, user_id, coalesce(top_n, 10) AS top_n,
    list_sort(list_distinct([
        nullif(lower(regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '')
        FOR piece IN string_split(coalesce(preferred_genres, ''), ',')
    ])) AS preferences,
    []::BIGINT[] AS offered
FROM list_requests
WHERE user_id IS NOT NULL
