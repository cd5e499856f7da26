SELECT 'content_delete' AS resource, object_id::VARCHAR AS entity_key, step, 'DELETE' AS method,
       path
FROM expired_content WHERE path IS NOT NULL
