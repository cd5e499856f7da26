SELECT path, step, kind, object_id, if(kind = 'invitation', parent_id, NULL) AS survey_id,
       delete_mode
FROM expired_content
