WITH RECURSIVE creators AS (
    SELECT identity_key, lower(rtrim(created_by, ' ')) AS creator_key
    FROM credential_rows WHERE identity_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY identity_key ORDER BY created NULLS LAST, creator_key NULLS LAST) = 1
),
roots AS (
    SELECT identity_key FROM creators WHERE creator_key IS NULL OR creator_key = identity_key
    UNION
    SELECT creator_key FROM creators WHERE creator_key NOT IN (SELECT identity_key FROM creators)
),
descendants AS (
    SELECT identity_key, identity_key AS root_key, 0 AS depth FROM roots
    UNION ALL
    SELECT c.identity_key, root_key, depth + 1
    FROM descendants d JOIN creators c ON c.creator_key = d.identity_key
    WHERE c.identity_key <> c.creator_key
)
SELECT * FROM creators LEFT JOIN descendants USING (identity_key)
