"""Audits of admin activity and logins."""
