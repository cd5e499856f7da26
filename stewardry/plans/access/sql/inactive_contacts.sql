SELECT * FROM inactive_accounts
