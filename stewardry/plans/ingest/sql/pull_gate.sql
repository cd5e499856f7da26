WITH needs (resource, per_survey, jobs) AS (
    VALUES ('contacts', false, ['admin_status_report', 'least_privilege']),
           ('dashboards', false, ['content_retention']),
           ('invitations', true, ['content_retention']),
           ('responses', true, ['response_bulk_delete']),
           ('survey_list', false, ['email_leak_audit']),
           ('surveys', false, ['content_retention', 'response_bulk_delete']),
           ('unused_styles', false, ['content_retention'])
),
owners AS (
    SELECT DISTINCT true AS per_survey, id AS owner FROM reply_items
    WHERE resource = 'surveys' AND id IS NOT NULL
    UNION ALL SELECT false, NULL
),
pages AS (
    SELECT resource, listing_id, page_num,
           arg_max(json_array_length(payload), reply_id) FILTER (usable) AS items
    FROM parsed_replies WHERE listing_id IS NOT NULL AND page_num >= 1 GROUP BY ALL
),
listings AS (
    SELECT resource, listing_id,
           max(page_num) = count(items) AND last(items ORDER BY page_num) = 0 AS complete
    FROM pages GROUP BY resource, listing_id
),
pulled AS (
    SELECT resource, if(per_survey, survey_id, NULL) AS owner,
           if(bool_and(if(resource = 'survey_list', usable, complete)), 'complete', 'broken')
               AS found
    FROM parsed_replies JOIN needs USING (resource) LEFT JOIN listings USING (resource, listing_id)
    GROUP BY 1, 2
)
SELECT needs.resource, owners.owner AS survey_id, coalesce(found, 'absent') AS state,
       if(state = 'complete', [], jobs) AS blocks
FROM needs JOIN owners USING (per_survey)
LEFT JOIN pulled
    ON pulled.resource = needs.resource AND pulled.owner IS NOT DISTINCT FROM owners.owner
