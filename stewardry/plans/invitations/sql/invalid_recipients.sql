SELECT reply_id, entry_pos, campaign_key, email, status,
       concat('Warning: ', email, ' was not valid.') AS warning
FROM verdicts WHERE rejected
