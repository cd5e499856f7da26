"""Scans of surveys and answers for email addresses and sensitive phrases."""
