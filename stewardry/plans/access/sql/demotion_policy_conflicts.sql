SELECT identity_key, if(qualifies, 'qualified_only', 'active_only') AS conflict, last_login
FROM accounts JOIN rebuild_targets USING (identity_key) LEFT JOIN last_logins USING (identity_key)
WHERE identity_key <> ''
  AND qualifies = (identity_key IN (SELECT identity_key FROM inactive_accounts))
