"""Ingestion and validation of data pulled from the platform."""
