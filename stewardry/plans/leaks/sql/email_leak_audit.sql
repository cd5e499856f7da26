SELECT survey_id, export_id, coalesce(len(e.emails), 0) AS match_count,
       coalesce(e.emails, []) AS emails,
       if(match_count > 0, 'http://127.0.0.1/admin/surveys/' || survey_id, NULL) AS edit_url
FROM (
    SELECT DISTINCT id AS survey_id FROM reply_items
    WHERE resource = 'survey_list' AND id IS NOT NULL
      AND lower(item ->> '$.list_item_type') = 'survey'
)
LEFT JOIN latest_exports e USING (survey_id)
