SELECT identity_key, user_name FROM rebuild_targets WHERE qualifies
