SELECT coalesce(
    (SELECT min(unique_identifier) FROM role_rows r
     WHERE r.identity_key = p.identity_key AND r.role_id IS NOT DISTINCT FROM p.role_id),
    (SELECT user_name FROM rebuild_targets t WHERE t.identity_key = p.identity_key)
) AS unique_identifier, role_id
FROM rebuilt_pairs p
