-- Terms that the jobs' SQL statements share, with the default settings written out.
WITH RECURSIVE
role_keys AS (
    SELECT role_id, role_name, lower(rtrim(role_name, ' ')) AS role_key,
           role_key IN ('system administrator', 'contact administrator', 'survey administrator',
                        'report administrator', 'survey editor') AS is_admin_role,
           role_key IN ('respondent', 'report viewer') AS is_respondent_role
    FROM app_roles
),
role_rows AS (
    SELECT *, lower(rtrim(unique_identifier, ' ')) AS identity_key FROM identity_roles
),
held_roles AS (
    SELECT * FROM role_rows JOIN role_keys USING (role_id) WHERE identity_key IS NOT NULL
),
admins AS (SELECT DISTINCT identity_key FROM held_roles WHERE is_admin_role),
credential_rows AS (
    SELECT *, lower(rtrim(unique_identifier, ' ')) AS identity_key,
           string_split(identity_key, '\')[-1] AS plain_key,
           nullif(lower(trim(email, ' ')), '') AS address
    FROM credentials
),
accounts AS (
    SELECT identity_key, min(unique_identifier) AS user_name
    FROM credential_rows WHERE identity_key IS NOT NULL GROUP BY ALL
),
login_rows AS (
    SELECT *, lower(rtrim(unique_identifier, ' ')) AS identity_key
    FROM login_activity WHERE unique_identifier IS NOT NULL AND last_login IS NOT NULL
),
last_logins AS (SELECT identity_key, max(last_login) AS last_login FROM login_rows GROUP BY ALL),
link_rows AS (SELECT *, lower(rtrim(identifier, ' ')) AS identity_key FROM identity_links),

-- Admin-like work.
any_work AS (
    SELECT *, lower(rtrim(user_name, ' ')) AS identity_key
    FROM (
        SELECT object_id, kind, 'create' AS action, created_by AS user_name,
               created_date AS acted_at
        FROM content_objects
        WHERE kind IN ('survey', 'invitation', 'style', 'report', 'group', 'folder')
        UNION ALL
        SELECT object_id, kind, 'modify', modified_by, modified_date
        FROM content_objects WHERE kind IN ('survey', 'style', 'report', 'group')
        UNION ALL SELECT NULL, 'credential', 'create', created_by, created FROM credentials
        UNION ALL SELECT NULL, 'credential', 'modify', modified_by, NULL FROM credentials
    )
    WHERE user_name IS NOT NULL
),
recent_work AS (
    SELECT * FROM any_work WHERE acted_at > TIMESTAMP '2024-01-01' AND kind <> 'folder'
),
recent_style_edits AS (
    SELECT * FROM content_objects
    WHERE kind = 'style' AND modified_by IS NOT NULL AND modified_date > TIMESTAMP '2024-01-01'
),
audited_work AS (
    SELECT identity_key, user_name FROM recent_work WHERE NOT (kind = 'style' AND action = 'modify')
    UNION ALL SELECT lower(rtrim(created_by, ' ')), created_by FROM recent_style_edits
),
inactive_accounts AS (
    SELECT * FROM accounts ANTI JOIN audited_work USING (identity_key)
    WHERE identity_key NOT IN ('', 'admin')
),

-- The role rebuild.
qualified AS (
    SELECT identity_key FROM last_logins SEMI JOIN any_work USING (identity_key)
    WHERE last_login > TIMESTAMP '2024-05-23' AND identity_key <> 'admin'
),
rebuild_targets AS (
    SELECT identity_key, true AS qualifies, coalesce(
        (SELECT user_name FROM accounts a WHERE a.identity_key = q.identity_key),
        least((SELECT min(user_name) FROM any_work w WHERE w.identity_key = q.identity_key),
              (SELECT min(unique_identifier) FROM login_rows l
               WHERE l.identity_key = q.identity_key AND last_login > TIMESTAMP '2024-05-23'))
    ) AS user_name
    FROM qualified q
    UNION ALL
    SELECT identity_key, false, user_name
    FROM accounts ANTI JOIN qualified USING (identity_key) WHERE identity_key <> 'admin'
),
rebuild_grants AS (
    SELECT identity_key, user_name, role_id
    FROM rebuild_targets JOIN role_keys ON qualifies = is_admin_role
    WHERE is_respondent_role OR (is_admin_role AND role_key <> 'system administrator')
),
rebuilt_pairs AS (
    SELECT identity_key, role_id FROM role_rows
    WHERE identity_key IS NULL OR identity_key = 'admin' OR identity_key IN (FROM admins)
    UNION SELECT identity_key, role_id FROM rebuild_grants
),

-- Retention.
live_responses AS (SELECT * FROM responses WHERE deleted IS NOT TRUE),
live_answers AS (SELECT * FROM response_answers WHERE deleted IS NOT TRUE),
live_surveys AS (SELECT * FROM content_objects WHERE kind = 'survey' AND deleted IS NOT TRUE),
expired_responses AS (SELECT * FROM live_responses WHERE last_edit < TIMESTAMP '2023-01-01'),
expired_content AS (
    SELECT *,
           list_position(['invitation', 'report', 'survey', 'style'], kind)::INTEGER AS step,
           if(kind = 'survey', 'soft', 'hard') AS delete_mode,
           '/api/v1/' || CASE kind
               WHEN 'invitation' THEN 'surveys/' || parent_id || '/invitations/'
               WHEN 'report' THEN 'reports/'
               WHEN 'survey' THEN 'surveys/'
               ELSE 'style-templates/'
           END || object_id AS path
    FROM content_objects
    WHERE CASE kind
        WHEN 'invitation' THEN last_sent < TIMESTAMP '2023-06-24'
        WHEN 'report' THEN modified_date < TIMESTAMP '2023-06-24' AND report_type = 'Dashboard'
        WHEN 'survey' THEN created_date < TIMESTAMP '2023-06-24' AND deleted IS NOT TRUE
        WHEN 'style' THEN created_date < TIMESTAMP '2023-06-24' AND NOT in_use AND is_editable
                          AND lower(name) IS DISTINCT FROM 'default'
    END
),

-- The migration.
migrated_columns AS (
    SELECT *, lower(rtrim(user_name, ' ')) AS identity_key,
           string_split(identity_key, '\')[-1] AS plain_key,
           string_split(user_name, '\')[-1] AS new_value
    FROM (
        SELECT 'identity_roles' AS source, unique_identifier AS user_name FROM identity_roles
        UNION ALL SELECT 'responses', unique_identifier FROM responses
        UNION ALL SELECT kind, identifier FROM identity_links
        UNION ALL
        SELECT kind, created_by FROM content_objects
        WHERE kind IN ('survey', 'invitation', 'group', 'panel', 'folder', 'content_folder',
                       'content_item', 'response_template', 'appearance_preset')
    )
    WHERE user_name IS NOT NULL
),
migrated_values AS (SELECT * FROM migrated_columns WHERE contains(user_name, '\')),

-- Landed API replies.
parsed_replies AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
           if(resource IN ('contact_roles', 'recipient_results'), document, document -> '$.items')
               AS payload,
           coalesce(http_status = 200 AND json_type(payload) = 'ARRAY', false) AS usable
    FROM (SELECT DISTINCT * FROM api_replies)
),
reply_items AS (
    SELECT *, item ->> '$.id' AS id_text, try_cast(id_text AS BIGINT) AS id,
           item ->> CASE resource
               WHEN 'responses' THEN '$.last_edit'
               WHEN 'invitations' THEN '$.last_sent'
               WHEN 'dashboards' THEN '$.modified_date'
               ELSE '$.created_date'
           END AS date_text,
           regexp_extract(
               date_text,
               '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
               ['clock', 'sign', 'hours', 'minutes']
           ) AS date_parts,
           try_cast(date_parts['clock'] AS TIMESTAMP) - to_minutes(
               if(date_parts['sign'] = '-', -1, 1) * (
                   coalesce(try_cast(date_parts['hours'] AS INTEGER), 0) * 60
                   + coalesce(try_cast(date_parts['minutes'] AS INTEGER), 0))
           ) AS item_date
    FROM (
        SELECT reply_id, resource, survey_id, campaign_key, contact_id, received_at,
               unnest(payload -> '$[*]') AS item,
               generate_subscripts(payload -> '$[*]', 1)::INTEGER AS item_pos
        FROM parsed_replies WHERE usable
    )
),
child_items AS (
    SELECT * FROM reply_items
    WHERE resource IN ('responses', 'invitations')
      AND survey_id IN (SELECT id FROM reply_items WHERE resource = 'surveys')
),
bulk_deletions AS (
    SELECT survey_id, list(DISTINCT id ORDER BY id) AS ids,
           '/api/v1/surveys/' || survey_id || '/responses/bulk-delete' AS path
    FROM child_items
    WHERE resource = 'responses' AND id IS NOT NULL AND item_date < TIMESTAMP '2023-06-24'
    GROUP BY survey_id
),
listed_deletions AS (
    WITH old_items AS (
        SELECT * FROM (FROM reply_items WHERE resource <> 'invitations' UNION ALL FROM child_items)
        WHERE id IS NOT NULL AND item_date < TIMESTAMP '2023-06-24'
    )
    SELECT '/api/v1/surveys/' || survey_id || '/invitations/' || id AS path, 1 AS step,
           'invitation' AS kind, id AS object_id, 'hard' AS delete_mode
    FROM old_items WHERE resource = 'invitations'
    UNION
    SELECT '/api/v1/reports/' || id, 2, 'report', id, 'hard' FROM old_items
    WHERE resource = 'dashboards'
    UNION
    SELECT '/api/v1/surveys/' || id, 3, 'survey', id, 'soft' FROM old_items
    WHERE resource = 'surveys'
    UNION
    SELECT '/api/v1/style-templates/' || id, 4, 'style', id, 'hard' FROM old_items
    WHERE resource = 'unused_styles' AND (item ->> '$.is_editable') = 'true'
      AND lower(item ->> '$.name') IS DISTINCT FROM 'default'
),
contact_items AS (
    SELECT reply_id, item_pos, id_text AS contact_id, item ->> '$.email' AS email,
           item ->> '$.phone_sms' AS phone_sms, item ->> '$.status' AS status,
           try_cast(item ->> '$.is_email_verified' AS BOOLEAN) AS is_email_verified
    FROM reply_items WHERE resource = 'contacts'
),
listed_contacts AS (
    SELECT lower(rtrim(contact_id, ' ')) AS identity_key, * EXCLUDE (reply_id, item_pos)
    FROM contact_items WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identity_key ORDER BY reply_id DESC, item_pos DESC) = 1
),
demotions AS (
    SELECT *, '/api/v1/contacts/' || contact_id || '/roles' AS path
    FROM listed_contacts ANTI JOIN audited_work USING (identity_key)
    WHERE identity_key NOT IN ('', 'admin')
),
newest_role_replies AS (
    SELECT lower(rtrim(contact_id, ' ')) AS identity_key, max(reply_id) AS reply_id
    FROM parsed_replies WHERE resource = 'contact_roles' AND usable AND contact_id IS NOT NULL
    GROUP BY ALL
),
reported_roles AS (
    SELECT DISTINCT identity_key, lower(rtrim(item ->> '$', ' ')) AS role_key
    FROM newest_role_replies JOIN reply_items USING (reply_id) WHERE role_key IS NOT NULL
),
verdicts AS (
    SELECT reply_id, item_pos AS entry_pos, campaign_key, received_at,
           item ->> '$.email' AS email, item ->> '$.status' AS status,
           status IS DISTINCT FROM 'Valid' AS rejected
    FROM reply_items WHERE resource = 'recipient_results'
),

-- Invitation campaigns.
campaign_calls AS (
    SELECT campaign_key, unnest([1, 2, 3, 4]) AS step,
           unnest(['POST', 'PUT', 'POST', 'POST']) AS method,
           '/api/v1/surveys/' || survey_id || '/invitations' || unnest([
               '', '/{id}/message', '/{id}/panels/batch?skip_invalid_results=false',
               '/{id}/schedules'
           ]) AS path,
           unnest([
               to_json({
                   'name': name, 'invitation_type': 'Email', 'created_by': coalesce(created_by, ''),
                   'status': '', 'allow_opt_out': coalesce(allow_opt_out, true),
                   'allow_auto_login': coalesce(allow_auto_login, true),
                   'invitation_link_expiration_in_hours':
                       coalesce(invitation_link_expiration_in_hours, 168),
                   'company_profile_id': coalesce(company_profile_id, 1000),
                   'message_source_invitation_id': message_source_invitation_id
               }),
               to_json({
                   'from_email': message.from_email, 'from_name': message.from_name,
                   'subject': message.subject, 'body': message.body, 'invitation_type': 'Email'
               }),
               to_json([{'value': address, 'type': 'Email'}
                        FOR address IN coalesce(recipients, [])]),
               to_json({'scheduled_date': '2024-06-01T00:00:00.000Z'})
           ])::VARCHAR AS body
    FROM campaigns
),

-- Exports and captures.
scanned_exports AS (
    SELECT *, regexp_extract_all(coalesce(content, ''),
                                 '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS emails
    FROM survey_exports
),
latest_exports AS (
    SELECT * FROM scanned_exports WHERE language_code = 'en-US'
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY exported_at DESC, export_id DESC) = 1
),
winning_captures AS (
    SELECT * FROM device_captures WHERE captured <> ''
    QUALIFY row_number() OVER (
        PARTITION BY response_id, question ORDER BY captured_at DESC, capture_id DESC) = 1
),
overlaid_answers AS (
    SELECT a.* REPLACE (coalesce(captured, a.answer) AS answer), capture_id,
           captured IS NOT NULL AND captured IS DISTINCT FROM a.answer AS changed
    FROM response_answers a LEFT JOIN winning_captures USING (response_id, question)
)
