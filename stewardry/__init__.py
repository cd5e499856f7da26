"""Spark jobs for data governance on a survey platform.

Covers retention, access audits, role rebuilds, username migration, leak scans and invitation
batches. Jobs are defined in :mod:`stewardry.plans` and :mod:`stewardry.streaming`; the underlying
DataFrame transformations are in :mod:`stewardry.operators`.
"""

__version__ = "0.1.0"
