SELECT *, '["Respondent"]' AS body FROM demotions
