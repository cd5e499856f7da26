SELECT identity_key, list_sort(list_distinct(list(role_name))) AS role_names,
       CASE WHEN bool_or(is_admin_role) THEN 'admin'
            WHEN bool_or(is_respondent_role) THEN 'respondent'
            WHEN count(role_name) > 0 THEN 'other'
            ELSE 'none' END AS access_level,
       last_login
FROM accounts LEFT JOIN held_roles USING (identity_key) LEFT JOIN last_logins USING (identity_key)
GROUP BY identity_key, last_login
