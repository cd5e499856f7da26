SELECT object_id, name, parent_id, created_by, last_sent
FROM expired_content WHERE kind = 'invitation'
