SELECT *, NOT EXISTS (
    FROM role_rows r
    WHERE r.identity_key IS NOT DISTINCT FROM p.identity_key
      AND r.role_id IS NOT DISTINCT FROM p.role_id
) AS is_new
FROM rebuilt_pairs p
