WITH pages AS (
    SELECT resource, listing_id, page_num,
           arg_max(json_array_length(document, '$.items'), reply_id)
               FILTER (http_status = 200 AND json_type(document, '$.items') = 'ARRAY') AS items
    FROM parsed_replies WHERE listing_id IS NOT NULL AND page_num >= 1 GROUP BY ALL
),
listings AS (
    SELECT resource, listing_id, max(page_num) AS last_page,
           last_page - count(items) AS missing_pages, coalesce(sum(items), 0)::BIGINT AS item_count,
           missing_pages = 0 AND last(items ORDER BY page_num) = 0 AS complete,
           coalesce(list(page_num) FILTER (items IS NOT NULL), []) AS standing
    FROM pages GROUP BY resource, listing_id
)
SELECT * EXCLUDE (standing), if(complete, NULL, list_min(
    [page FOR page IN generate_series(1, len(standing) + 1) IF NOT list_contains(standing, page)]
))::INTEGER AS resume_page
FROM listings
