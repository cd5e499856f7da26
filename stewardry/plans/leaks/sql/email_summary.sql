SELECT survey_id, export_id, len(emails) AS match_count, emails,
       if(match_count > 0, 'http://127.0.0.1/admin/surveys/' || survey_id, NULL) AS edit_url
FROM latest_exports
