"""Retention of responses and their answers."""
