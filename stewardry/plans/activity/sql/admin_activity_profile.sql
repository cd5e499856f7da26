SELECT identity_key, kind, count(*) FILTER (action = 'create') AS creations,
       count(*) FILTER (action = 'modify') AS edits,
       min(acted_at) AS first_action, max(acted_at) AS last_action
FROM any_work GROUP BY identity_key, kind
