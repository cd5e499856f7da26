SELECT user_name AS unique_identifier, role_id FROM rebuild_grants
