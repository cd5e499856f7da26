SELECT DISTINCT id, item ->> '$.name' AS name FROM reply_items
WHERE resource = 'survey_list' AND id IS NOT NULL AND lower(item ->> '$.list_item_type') = 'survey'
