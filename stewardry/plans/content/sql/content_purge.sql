SELECT c.object_id, c.kind, coalesce(delete_mode || '_delete', 'keep') AS action,
       if(delete_mode = 'soft', true, c.deleted) AS deleted,
       if(delete_mode = 'soft', TIMESTAMP '2024-06-01', c.deleted_date) AS deleted_date
FROM content_objects c LEFT JOIN expired_content USING (object_id)
