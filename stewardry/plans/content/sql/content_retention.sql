SELECT * FROM listed_deletions
