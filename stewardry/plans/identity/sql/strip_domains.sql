SELECT source, new_value AS user_name, count(*) AS row_count
FROM migrated_columns GROUP BY source, new_value
