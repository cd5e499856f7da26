"""Retention of invitations, dashboards, surveys and styles."""
