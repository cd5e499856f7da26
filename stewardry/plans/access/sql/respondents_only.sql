SELECT identity_key FROM held_roles WHERE is_respondent_role EXCEPT FROM admins
