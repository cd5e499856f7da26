SELECT object_id, name, parent_id, created_by, created_date
FROM expired_content WHERE kind = 'style'
