SELECT object_id, name, parent_id, created_by, modified_date
FROM expired_content WHERE kind = 'report'
