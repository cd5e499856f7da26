WITH planned AS (
    SELECT 'bulk_delete' AS resource, survey_id::VARCHAR AS entity_key, path FROM bulk_deletions
    UNION ALL SELECT 'role_update', identity_key, path FROM demotions
),
receipts AS (
    SELECT DISTINCT resource, reply_id, http_status,
           if(resource = 'bulk_delete', survey_id::VARCHAR, lower(rtrim(contact_id, ' ')))
               AS entity_key
    FROM api_replies
)
SELECT resource, entity_key, path, count(reply_id) AS attempts,
       last(http_status ORDER BY reply_id) AS last_status
FROM planned LEFT JOIN receipts USING (resource, entity_key)
GROUP BY resource, entity_key, path HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
