SELECT identity_key, admin_roles, last_action, last_login,
       coalesce(last_login > TIMESTAMP '2023-12-16', false) AS still_logs_in
FROM (
    SELECT identity_key, count(DISTINCT role_key)::INTEGER AS admin_roles
    FROM held_roles WHERE is_admin_role AND identity_key <> 'admin' GROUP BY identity_key
)
LEFT JOIN (
    SELECT identity_key, max(acted_at) AS last_action
    FROM any_work WHERE kind <> 'folder' GROUP BY identity_key
) USING (identity_key)
LEFT JOIN last_logins USING (identity_key)
WHERE last_action IS NULL OR last_action <= TIMESTAMP '2024-01-01'
