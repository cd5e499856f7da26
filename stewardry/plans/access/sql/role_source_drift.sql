WITH stored AS (
    SELECT identity_key, role_key FROM held_roles SEMI JOIN newest_role_replies USING (identity_key)
)
SELECT *, role_key IN ('system administrator', 'contact administrator', 'survey administrator',
                       'report administrator', 'survey editor') AS is_admin_role
FROM (
    SELECT *, 'api' AS only_in FROM (FROM reported_roles EXCEPT FROM stored)
    UNION ALL
    SELECT *, 'database' FROM (FROM stored EXCEPT FROM reported_roles)
)
