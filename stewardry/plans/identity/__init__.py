"""Migration from directory accounts to plain usernames (no domain prefix)."""
