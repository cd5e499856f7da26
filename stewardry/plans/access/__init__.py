"""Roles, demotions and role groups."""
