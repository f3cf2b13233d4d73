SELECT 0 AS request_id, NULL::BIGINT AS user_id, 10 AS top_n, []::VARCHAR[] AS preferences, []::BIGINT[] AS offered
