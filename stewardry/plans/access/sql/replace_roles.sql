SELECT identity_key, role_id, false AS demoted
FROM role_rows ANTI JOIN inactive_accounts USING (identity_key)
UNION
SELECT identity_key, unnest((SELECT list(role_id) FROM role_keys WHERE role_key = 'respondent')),
       true
FROM inactive_accounts
