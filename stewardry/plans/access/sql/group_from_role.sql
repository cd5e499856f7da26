SELECT identity_key, 'AllContactAdmins' AS group_name, min(unique_identifier) AS member_id
FROM held_roles WHERE role_key = 'contact administrator' GROUP BY identity_key
