-- Each match is looked for in the text that follows the one before it.
WITH RECURSIVE located AS (
    SELECT export_id, 0 AS match_no, survey_id, 1 AS start_pos, '' AS email FROM scanned_exports
    UNION ALL
    SELECT l.export_id, match_no + 1, l.survey_id,
           (start_pos + length(email) - 1
            + instr(substr(content, start_pos + length(email)), emails[match_no + 1]))::INTEGER,
           emails[match_no + 1]
    FROM located l JOIN scanned_exports USING (export_id) WHERE match_no < len(emails)
)
SELECT * FROM located WHERE match_no > 0
