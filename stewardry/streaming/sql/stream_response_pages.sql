SELECT id AS response_id, last(survey_id ORDER BY reply_id) AS survey_id,
       max(item_date) AS last_edit, count(DISTINCT reply_id) AS replies,
       coalesce(last_edit < TIMESTAMP '2023-06-24', false) AS is_old
FROM reply_items WHERE resource = 'responses' AND id IS NOT NULL GROUP BY id
