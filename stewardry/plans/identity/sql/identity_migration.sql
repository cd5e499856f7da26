SELECT lower(rtrim(new_value, ' ')) AS identity_key, min(new_value) AS user_name,
       count(*) AS values_changed
FROM migrated_values GROUP BY 1
