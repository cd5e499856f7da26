SELECT identity_key, min(unique_identifier) AS user_name
FROM held_roles WHERE is_admin_role GROUP BY identity_key
