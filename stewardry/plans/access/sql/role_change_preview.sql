SELECT 'admin_before' AS cohort, identity_key FROM admins
UNION
SELECT 'respondent_before', identity_key
FROM held_roles ANTI JOIN admins USING (identity_key) WHERE is_respondent_role
UNION
SELECT 'protected', 'admin'
UNION
SELECT if(qualifies, 'admin_after', 'respondent_after'), identity_key FROM rebuild_targets
