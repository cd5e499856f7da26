SELECT * FROM campaign_calls WHERE path IS NOT NULL
