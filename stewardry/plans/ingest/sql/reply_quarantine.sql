SELECT reply_id, resource,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed_json'
            ELSE 'wrong_shape' END AS reason,
       coalesce(listing_id, page_num, survey_id, campaign_key, length(contact_id)) IS NOT NULL
       AND EXISTS (
           FROM parsed_replies good
           WHERE good.usable AND good.resource = bad.resource
             AND good.listing_id IS NOT DISTINCT FROM bad.listing_id
             AND good.page_num IS NOT DISTINCT FROM bad.page_num
             AND good.survey_id IS NOT DISTINCT FROM bad.survey_id
             AND good.campaign_key IS NOT DISTINCT FROM bad.campaign_key
             AND good.contact_id IS NOT DISTINCT FROM bad.contact_id
       ) AS recovered
FROM parsed_replies bad
WHERE NOT usable AND resource NOT IN ('bulk_delete', 'role_update', 'group_member')
