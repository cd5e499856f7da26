WITH moved AS (
    SELECT identity_key AS old_key, plain_key, count(*) AS moved_rows
    FROM migrated_values GROUP BY ALL
),
owned AS (SELECT plain_key, count(*) AS account_rows FROM migrated_columns GROUP BY ALL),
known AS (
    SELECT plain_key, bool_or(identity_key = plain_key) AS existed,
           count(DISTINCT address) AS addresses
    FROM credential_rows WHERE plain_key <> '' GROUP BY ALL
),
confirmed AS (
    SELECT prefixed.identity_key FROM credential_rows AS prefixed
    JOIN credential_rows AS plain
        ON plain.identity_key = prefixed.plain_key AND plain.address = prefixed.address
)
SELECT old_key, plain_key, moved_rows, account_rows,
       CASE WHEN existed THEN if(old_key IN (FROM confirmed), 'same_address', 'unconfirmed')
            WHEN addresses = 1 THEN 'imported'
            ELSE 'no_account' END AS outcome,
       old_key IN (SELECT identity_key FROM accounts) AS had_account
FROM moved JOIN owned USING (plain_key) LEFT JOIN known USING (plain_key)
