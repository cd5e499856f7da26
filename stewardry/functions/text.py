"""Text search for email addresses, regex patterns and literal phrases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting

# Email address pattern used by the leak scans.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# An address can only start at the beginning of a run of address characters or at the end of the
# previous match. This anchor does not change the matches, but stops the regex from retrying at
# every position of an embedded image, which is quadratic in the image's length.
_EMAIL_START = r"(?:\G|(?<![a-zA-Z0-9._%+-]))"


def _optimize_pattern(pattern: str) -> Column:
    return F.lit(_EMAIL_START + pattern if pattern == EMAIL_PATTERN else pattern)


def _words_with_at_sign(text: Column) -> Column:
    """Drop most words without an ``@`` from ``text``, since they cannot contain an address."""

    def keep_boundary_words(part: Column) -> Column:
        first = F.substring_index(part, " ", 1)
        last = F.substring_index(part, " ", -1)
        return F.when(part.contains(" "), F.concat_ws(" ", first, last)).otherwise(part)

    return F.array_join(F.transform(F.split(text, "@"), keep_boundary_words), "@")


def matches(text: Column, pattern: str = EMAIL_PATTERN) -> Column:
    """Return all non-overlapping ``pattern`` matches in order, or an empty array for null text."""
    may_match = text.isNotNull()
    if pattern == EMAIL_PATTERN:
        # Prefiltering by splitting on "@" is several times faster than running the regex on prose.
        may_match = text.contains("@")
        text = _words_with_at_sign(text)
    all_matches = F.regexp_extract_all(text, _optimize_pattern(pattern), 0)
    return F.when(may_match, all_matches).otherwise(F.array())


def split_on_pattern(text: Column, pattern: str = EMAIL_PATTERN) -> Column:
    """Split ``text`` around the matches of ``pattern``."""
    return F.split(text, _optimize_pattern(pattern))


def extract_distinct_emails(text: Column) -> Column:
    """Return the distinct lowercased email addresses in ``text``."""
    return F.array_distinct(
        F.transform(matches(text), lambda address: F.lower(address))
    )


def is_email(text: Column) -> Column:
    """Check whether the entire text matches the email address pattern."""
    return text.rlike(rf"\A{EMAIL_PATTERN}\z")


def phrase_pattern(phrase: str) -> str:
    """Build a regex that matches ``phrase`` literally, ignoring case for ASCII letters only."""
    if not phrase:
        raise InvalidSetting("a search term must not be empty")
    return r"(?i)\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E"
