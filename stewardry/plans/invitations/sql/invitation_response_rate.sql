WITH sent AS (FROM content_objects WHERE kind = 'invitation' AND last_sent IS NOT NULL),
outcomes AS (
    SELECT object_id, identity_key, bool_or(started < last_sent + INTERVAL 168 HOURS) AS prompt
    FROM sent
    JOIN (
        SELECT DISTINCT object_id, identity_key FROM link_rows WHERE kind = 'invitation_recipient'
    ) USING (object_id)
    LEFT JOIN live_responses ON lower(rtrim(unique_identifier, ' ')) = identity_key
                            AND survey_id = parent_id AND started >= last_sent
    GROUP BY ALL
)
SELECT object_id AS invitation_id, count(identity_key) AS recipients,
       count(*) FILTER (prompt) AS in_time, count(*) FILTER (NOT prompt) AS late,
       in_time / nullif(recipients, 0) AS response_rate
FROM sent LEFT JOIN outcomes USING (object_id) GROUP BY object_id
