SELECT survey_id, len(ids) AS response_count, 'POST' AS method, path,
       '{"survey_id":"' || survey_id || '","response_ids":[' || array_to_string(ids, ',') || ']}'
           AS body
FROM bulk_deletions
