SELECT source, identity_key, count(*) AS row_count,
       identity_key IN (SELECT identity_key FROM migrated_columns) AS is_split
FROM (
    SELECT source, lower(rtrim(user_name, ' ')) AS identity_key
    FROM (
        SELECT 'credentials.unique_identifier' AS source, unique_identifier AS user_name
        FROM credentials
        UNION ALL SELECT 'credentials.created_by', created_by FROM credentials
        UNION ALL SELECT 'credentials.modified_by', modified_by FROM credentials
        UNION ALL SELECT 'login_activity.unique_identifier', unique_identifier FROM login_activity
        UNION ALL SELECT 'content_objects.modified_by', modified_by FROM content_objects
        UNION ALL
        SELECT 'content_objects.created_by', created_by FROM content_objects
        WHERE kind NOT IN ('survey', 'invitation', 'group', 'panel', 'folder', 'content_folder',
                           'content_item', 'response_template', 'appearance_preset')
    )
    WHERE contains(user_name, '\')
)
GROUP BY source, identity_key
