SELECT campaign_key, ((place + 99) // 100)::INTEGER AS batch_no,
       count(*)::INTEGER AS recipient_count,
       to_json(list({'value': address, 'type': 'Email'} ORDER BY place))::VARCHAR AS body
FROM (
    SELECT campaign_key, unnest(recipients) AS address, generate_subscripts(recipients, 1) AS place
    FROM campaigns
)
GROUP BY campaign_key, batch_no
