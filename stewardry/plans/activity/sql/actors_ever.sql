SELECT identity_key, min(user_name) AS user_name FROM any_work GROUP BY identity_key
