SELECT plain_key, count(DISTINCT address) AS address_count,
       if(address_count = 1, min(address), NULL) AS email,
       CASE WHEN bool_or(identity_key = plain_key) THEN 'exists'
            WHEN address_count = 1 THEN 'ready'
            WHEN address_count > 1 THEN 'ambiguous'
            ELSE 'no_email' END AS status
FROM (SELECT DISTINCT plain_key FROM migrated_values WHERE plain_key <> '')
LEFT JOIN credential_rows USING (plain_key)
GROUP BY plain_key
