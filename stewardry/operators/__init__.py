"""Governance rules implemented as DataFrame transformations."""
