WITH held AS (SELECT identity_key, role_id FROM role_rows WHERE identity_key <> 'admin'),
target AS (SELECT identity_key, role_id FROM rebuild_grants)
SELECT *, 'grant' AS change FROM (FROM target EXCEPT FROM held)
UNION ALL
SELECT *, 'revoke' FROM (FROM held EXCEPT FROM target)
