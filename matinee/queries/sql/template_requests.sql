-- A request for ten movies from every template user.
SELECT DISTINCT user_id AS request_id, user_id, 10 AS top_n, []::VARCHAR[] AS preferences, []::BIGINT[] AS offered
FROM target_users
