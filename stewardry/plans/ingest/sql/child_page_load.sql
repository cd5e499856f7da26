SELECT reply_id, item_pos, resource, survey_id, id AS item_id, item_date FROM child_items
