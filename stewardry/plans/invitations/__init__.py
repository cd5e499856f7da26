"""Invitation campaigns and their recipients."""
