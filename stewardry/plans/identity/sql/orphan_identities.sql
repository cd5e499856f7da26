SELECT identity_key, count(*) FILTER (place = 'role') AS role_rows,
       count(*) FILTER (place = 'link') AS link_rows,
       count(*) FILTER (place = 'content') AS content_rows,
       count(*) FILTER (place = 'response') AS response_rows
FROM (
    SELECT 'role' AS place, identity_key FROM role_rows
    UNION ALL SELECT 'link', identity_key FROM link_rows
    UNION ALL SELECT 'content', lower(rtrim(created_by, ' ')) FROM content_objects
    UNION ALL SELECT 'response', lower(rtrim(unique_identifier, ' ')) FROM responses
)
ANTI JOIN accounts USING (identity_key)
WHERE identity_key IS NOT NULL GROUP BY identity_key
