SELECT moment, table_name, row_count,
       if(moment = 'after_stop', deleted_before, deleted_after) AS deleted_rows
FROM (
    SELECT *, unnest(['after_stop', 'after_restart', 'after_rerun']) AS moment
    FROM (
        SELECT 'responses' AS table_name, count(*) AS row_count,
               count(*) FILTER (deleted) AS deleted_before,
               count(*) FILTER (deleted OR last_edit < TIMESTAMP '2023-01-01') AS deleted_after
        FROM responses
        UNION ALL
        SELECT 'response_answers', count(*), count(*) FILTER (a.deleted),
               count(*) FILTER (a.deleted OR e.response_id IS NOT NULL)
        FROM response_answers a LEFT JOIN expired_responses e ON a.response_id = e.response_id
    )
)
