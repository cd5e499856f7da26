WITH migrated_roles AS (
    SELECT string_split(identity_key, '\')[-1] AS identity_key, role_id FROM role_rows
),
remaining_actors AS (
    SELECT if(action = 'create' AND kind IN ('survey', 'invitation', 'group', 'folder'),
              string_split(identity_key, '\')[-1], identity_key) AS identity_key
    FROM any_work ANTI JOIN (FROM expired_content WHERE delete_mode = 'hard') USING (object_id)
),
promoted AS (
    SELECT identity_key FROM last_logins SEMI JOIN remaining_actors USING (identity_key)
    WHERE last_login > TIMESTAMP '2024-05-23'
),
pairs AS (
    SELECT * FROM migrated_roles
    WHERE identity_key IS NULL OR identity_key = 'admin' OR identity_key IN (
        SELECT identity_key FROM migrated_roles JOIN role_keys USING (role_id) WHERE is_admin_role)
    UNION
    SELECT identity_key, role_id
    FROM (
        SELECT identity_key, true AS qualifies FROM promoted
        UNION ALL SELECT identity_key, false FROM accounts ANTI JOIN promoted USING (identity_key)
    )
    JOIN role_keys ON qualifies = is_admin_role
    WHERE identity_key <> 'admin'
      AND (is_respondent_role OR (is_admin_role AND role_key <> 'system administrator'))
)
SELECT 'identity_migration' AS job, 'values_changed' AS measure, count(*) AS total
FROM migrated_values
UNION ALL SELECT 'response_retention', 'expired', count(*) FROM expired_responses
UNION ALL
SELECT 'response_retention', 'answers_flagged', count(*)
FROM live_answers SEMI JOIN expired_responses USING (response_id)
UNION ALL
SELECT 'content_purge', 'hard_delete', count(*) FROM expired_content WHERE kind <> 'survey'
UNION ALL
SELECT 'content_purge', 'soft_delete', count(*) FROM expired_content WHERE kind = 'survey'
UNION ALL SELECT 'role_reassignment', 'pairs', count(*) FROM pairs
UNION ALL
SELECT 'role_reassignment', 'is_new', count(*) FROM (FROM pairs EXCEPT FROM migrated_roles)
