SELECT 'app_roles' AS table_name, count(*) AS row_count FROM app_roles
UNION ALL SELECT 'credentials', count(*) FROM credentials
UNION ALL SELECT 'identity_roles', count(*) FROM identity_roles
UNION ALL SELECT 'login_activity', count(*) FROM login_activity
UNION ALL SELECT 'content_objects', count(*) FROM content_objects
UNION ALL SELECT 'identity_links', count(*) FROM identity_links
UNION ALL SELECT 'responses', count(*) FROM responses
UNION ALL SELECT 'response_answers', count(*) FROM response_answers
UNION ALL SELECT 'device_captures', count(*) FROM device_captures
UNION ALL SELECT 'survey_exports', count(*) FROM survey_exports
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'api_replies', count(*) FROM api_replies
