SELECT survey_id, batch_no, count(*) AS response_count,
       '/api/v1/surveys/' || survey_id || '/responses/bulk-delete' AS path,
       '{"survey_id":"' || survey_id || '","response_ids":['
           || string_agg(response_id::VARCHAR, ',' ORDER BY response_id) || ']}' AS body
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY survey_id ORDER BY response_id) + 99) // 100 AS batch_no
    FROM expired_responses WHERE survey_id IS NOT NULL
)
GROUP BY survey_id, batch_no
