WITH due_surveys AS (
    SELECT object_id FROM content_objects
    WHERE kind = 'survey' AND deleted AND deleted_date < TIMESTAMP '2024-05-02'
),
removed_responses AS (
    SELECT response_id FROM responses
    WHERE (deleted AND deleted_date < TIMESTAMP '2024-05-02') OR survey_id IN (FROM due_surveys)
),
judged AS (
    SELECT 'content_objects' AS table_name, object_id IN (
        FROM due_surveys UNION SELECT object_id FROM expired_content WHERE delete_mode = 'hard'
    ) AS is_purged
    FROM content_objects
    UNION ALL SELECT 'responses', response_id IN (FROM removed_responses) FROM responses
    UNION ALL
    SELECT 'response_answers', (response_id IN (FROM removed_responses)) IS TRUE
    FROM response_answers
),
counted AS (
    SELECT table_name, count(*) FILTER (NOT is_purged) AS published_rows,
           count(*) FILTER (is_purged) AS purged_rows
    FROM (VALUES ('content_objects'), ('responses'), ('response_answers')) AS names (table_name)
    LEFT JOIN judged USING (table_name) GROUP BY ALL
)
SELECT 'before_erasure' AS moment, *, purged_rows AS recoverable_rows FROM counted
UNION ALL SELECT 'after_erasure', *, 0 FROM counted
