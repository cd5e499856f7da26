WITH addresses AS (
    SELECT DISTINCT g.object_id AS group_id, address
    FROM content_objects g JOIN link_rows l USING (object_id)
    JOIN (SELECT DISTINCT identity_key, address FROM credential_rows) USING (identity_key)
    WHERE g.kind = 'group' AND l.kind = 'group_member' AND address IS NOT NULL
)
SELECT group_id, batch_no, count(*)::INTEGER AS recipient_count,
       list(address ORDER BY address) AS emails
FROM (
    SELECT *, (row_number() OVER (PARTITION BY group_id ORDER BY address) + 99) // 100 AS batch_no
    FROM addresses
)
GROUP BY group_id, batch_no
