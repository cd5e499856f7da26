SELECT survey_id, term, export_id, len(string_split(folded, term)) - 1 AS hits,
       instr(folded, term)::INTEGER AS first_pos
FROM (
    SELECT *, unnest(['confidential', 'internal use only', '(draft)']) AS term,
           translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM latest_exports
)
WHERE contains(folded, term)
