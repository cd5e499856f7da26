"""Output sinks. Every write goes to a new folder; nothing is ever overwritten."""
