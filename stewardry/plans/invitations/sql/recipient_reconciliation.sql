WITH newest AS (
    SELECT campaign_key, max(reply_id) AS reply_id FROM parsed_replies
    WHERE resource = 'recipient_results' AND usable GROUP BY campaign_key
),
answered AS (
    SELECT campaign_key, lower(trim(email, ' ')) AS address, bool_or(NOT rejected) AS is_valid
    FROM verdicts SEMI JOIN newest USING (reply_id) WHERE address <> '' GROUP BY ALL
),
sent AS (
    SELECT DISTINCT *, true AS was_sent
    FROM (SELECT campaign_key, lower(trim(unnest(recipients), ' ')) AS address FROM campaigns)
    WHERE address <> ''
)
SELECT campaign_key, count(reply_id) > 0 AS has_reply, count(was_sent) AS submitted,
       count(was_sent) FILTER (is_valid) AS accepted,
       count(was_sent) FILTER (NOT is_valid) AS rejected,
       count(was_sent) FILTER (is_valid IS NULL) AS unanswered,
       count(is_valid) FILTER (was_sent IS NULL) AS unexpected
FROM campaigns LEFT JOIN newest USING (campaign_key)
LEFT JOIN (FROM sent FULL JOIN answered USING (campaign_key, address)) USING (campaign_key)
GROUP BY campaign_key
