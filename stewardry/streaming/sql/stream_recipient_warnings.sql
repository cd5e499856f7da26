SELECT campaign_key, count(*) AS replies, sum(json_array_length(payload))::BIGINT AS entries,
       (SELECT count(*) FROM verdicts v WHERE v.campaign_key = r.campaign_key AND rejected)
           AS warnings,
       max(received_at) AS last_reply
FROM parsed_replies r WHERE resource = 'recipient_results' AND usable AND campaign_key IS NOT NULL
GROUP BY campaign_key
