SELECT * FROM content_objects
WHERE object_id NOT IN (SELECT object_id FROM expired_content WHERE delete_mode = 'hard')
