SELECT unique_identifier, last_login, identity_key IN (
    SELECT identity_key FROM reported_roles
    WHERE role_key IN ('system administrator', 'contact administrator', 'survey administrator',
                       'report administrator', 'survey editor')
) AS is_admin
FROM login_rows
SEMI JOIN listed_contacts USING (identity_key) SEMI JOIN newest_role_replies USING (identity_key)
WHERE last_login > TIMESTAMP '2023-12-16'
