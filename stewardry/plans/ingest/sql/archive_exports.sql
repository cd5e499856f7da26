SELECT survey_id, content, strlen(content) AS byte_count FROM latest_exports WHERE content <> ''
