SELECT plain_key, list(identity_key ORDER BY identity_key) AS old_keys,
       count(*)::INTEGER AS key_count,
       plain_key IN (SELECT identity_key FROM accounts) AS hits_plain_account
FROM (
    SELECT identity_key, plain_key FROM migrated_columns
    UNION
    SELECT identity_key, plain_key FROM credential_rows WHERE identity_key IS NOT NULL
)
GROUP BY plain_key HAVING count(*) > 1
