WITH RECURSIVE traits AS (
    SELECT DISTINCT identity_key, unnest([
        'name ' || nullif(plain_key, ''), 'email ' || address, 'phone ' || nullif(phone_sms, '')
    ]) AS trait
    FROM credential_rows WHERE identity_key <> ''
),
-- Only an account that is the least holder of all its traits can name a cluster.
seeds AS (
    SELECT identity_key
    FROM (SELECT *, min(identity_key) OVER (PARTITION BY trait) AS least_holder FROM traits)
    GROUP BY identity_key HAVING bool_and(trait IS NULL OR least_holder = identity_key)
),
reached AS (
    SELECT identity_key AS seed, identity_key FROM seeds
    UNION
    SELECT seed, identity_key
    FROM (SELECT DISTINCT seed, trait FROM reached JOIN traits USING (identity_key))
    JOIN traits USING (trait)
)
SELECT *, count(*) OVER (PARTITION BY cluster_key) AS cluster_size
FROM (SELECT identity_key, min(seed) AS cluster_key FROM reached GROUP BY identity_key)
