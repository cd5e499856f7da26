SELECT min(new_value) AS user_name FROM migrated_values GROUP BY lower(rtrim(new_value, ' '))
