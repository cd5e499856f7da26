"""Normalization of user names, role names and email addresses for comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOMAIN_SEPARATOR = "\\"


def name_key(name: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces to match the platform database's collation."""
    return F.lower(F.rtrim(name))


def identity_key(name: Column | str, case_sensitive: bool = False) -> Column:
    """Normalize a user name into ``identity_key``, the join key for users.

    Trailing spaces are ignored even when the database collation is ``case_sensitive``.
    """
    return (F.rtrim(name) if case_sensitive else name_key(name)).alias("identity_key")


def to_name_keys(
    names: Iterable[str | None], case_sensitive: bool = False
) -> list[str]:
    """Normalize ``names`` into a sorted list of distinct keys, ignoring nulls."""
    if isinstance(names, str):
        raise TypeError(f"expected a list of names, got the single text {names!r}")
    trimmed = (name.rstrip(" ") for name in names if name is not None)
    return sorted({name if case_sensitive else name.lower() for name in trimmed})


def matches_any_name(key_col: str, names: Iterable[str | None]) -> Column:
    """Check whether ``key_col`` equals the normalized key of any of ``names``."""
    return F.col(key_col).isin(to_name_keys(names))


def has_domain(name: Column | str) -> Column:
    """Check whether a user name has a domain prefix."""
    return F.contains(name, F.lit(DOMAIN_SEPARATOR))


def strip_domain(name: Column | str) -> Column:
    """Return the user name after the last domain separator, or unchanged if it has none."""
    return F.substring_index(name, DOMAIN_SEPARATOR, -1)


def normalize_email(address: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    trimmed = F.trim(address)
    return F.when(trimmed != "", F.lower(trimmed))
