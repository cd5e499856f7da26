WITH pulled AS (
    SELECT id AS response_id, survey_id, item_date FROM reply_items
    WHERE resource = 'responses' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY item_date DESC NULLS LAST, reply_id DESC) = 1
)
SELECT response_id, r.survey_id, greatest(r.last_edit, item_date) AS last_edit, deleted,
       if(greatest(r.last_edit, item_date) IS DISTINCT FROM r.last_edit, 'updated', 'kept')
           AS action
FROM responses r LEFT JOIN pulled USING (response_id)
UNION ALL
SELECT response_id, survey_id, item_date, false, 'inserted'
FROM pulled ANTI JOIN responses USING (response_id)
