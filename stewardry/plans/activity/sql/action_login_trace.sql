SELECT *, coalesce(prior_login < acted_at - INTERVAL 24 HOURS, true) AS unexplained
FROM (
    SELECT object_id, action, identity_key, acted_at,
           (SELECT max(last_login) FROM login_rows l
            WHERE l.identity_key = w.identity_key AND last_login <= acted_at) AS prior_login
    FROM any_work w WHERE kind NOT IN ('folder', 'credential') AND acted_at IS NOT NULL
)
