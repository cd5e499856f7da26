SELECT source, user_name AS old_value, new_value, count(*) AS row_count
FROM migrated_values GROUP BY ALL
