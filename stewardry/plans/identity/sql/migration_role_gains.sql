WITH people AS (
    SELECT identity_key, string_split(identity_key, '\')[-1] AS plain_key
    FROM (SELECT identity_key FROM role_rows UNION SELECT identity_key FROM accounts)
)
SELECT p.identity_key, role_id, plain_key, count(DISTINCT donor.identity_key) AS donors,
       is_admin_role
FROM people p JOIN held_roles donor ON string_split(donor.identity_key, '\')[-1] = plain_key
WHERE NOT EXISTS (
    FROM held_roles own WHERE own.identity_key = p.identity_key AND own.role_id = donor.role_id
)
GROUP BY ALL
