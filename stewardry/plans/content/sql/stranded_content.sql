WITH keepers AS (
    SELECT object_id, lower(rtrim(created_by, ' ')) AS identity_key FROM content_objects
    UNION
    SELECT object_id, identity_key FROM link_rows
    WHERE kind = 'access_entry' AND detail IN ('edit', 'manage')
)
SELECT object_id, kind, count(identity_key) AS keepers, max(last_login) AS last_keeper_login
FROM content_objects JOIN keepers USING (object_id)
LEFT JOIN last_logins USING (identity_key) LEFT JOIN accounts USING (identity_key)
WHERE kind IN ('survey', 'report') AND deleted IS NOT TRUE
GROUP BY object_id, kind
HAVING count(user_name) FILTER (last_login > TIMESTAMP '2023-12-16') = 0
