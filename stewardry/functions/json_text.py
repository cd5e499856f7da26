"""Strict JSON parsing and compact JSON serialization.

``from_json`` stops after the first value, so it accepts a page with trailing garbage as valid.
These parsers read ``[text, sentinel]`` instead: the text is exactly one well-formed value if
the sentinel, a hash of the text, is parsed as the next element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.logic import holds, let

READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# Options that let Spark round-trip values through JSON without loss.
LOSSLESS_OPTIONS = {
    **READ_OPTIONS,
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinel(
    text: Column, value_type: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse ``text`` followed by the sentinel, which is wrapped to match ``value_type``."""
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), _sentinel(text), F.lit(f"{suffix}]")
    )
    return F.from_json(wrapped, f"array<{value_type}>", READ_OPTIONS)


def is_well_formed(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON value."""
    return holds(F.get(_parse_with_sentinel(text, "string"), 1) == _sentinel(text))


def _first_if_sentinel_matches(pair: Column, text: Column) -> Column:
    def get_first_if_valid(arrays: Column) -> Column:
        return F.when(F.get(F.get(arrays, 1), 0) == _sentinel(text), F.get(arrays, 0))

    return let(pair, get_first_if_valid)


def array_entries(text: Column) -> Column:
    """Return the entries of a JSON array, or null if the text is not exactly one array.

    Strings are decoded and other entries stay JSON text, so one unexpected type cannot fail the rest.
    """
    return _first_if_sentinel_matches(
        _parse_with_sentinel(text, "array<string>", "[", "]"), text
    )


def page_entries(text: Column) -> Column:
    """Like :func:`array_entries`, but for the ``items`` array of a JSON object."""
    pages = _parse_with_sentinel(
        text, "struct<items: array<string>>", '{"items":[', "]}"
    )
    return _first_if_sentinel_matches(pages["items"], text)


def object_entries(read_entries: Callable[[Column], Column], text: Column) -> Column:
    """Return ``read_entries(text)``, nulling strings that could be mistaken for non-empty objects.

    Such strings contain escaped quotes. A text with escaped quotes is parsed again with them
    masked, after which only its object and array entries can still contain a quote.
    """
    has_escaped_quote = text.contains(r"\"") | text.contains(r"\u0022")
    masked_entries = read_entries(F.regexp_replace(text, r'\\(?:["\\]|u0022)', "_"))
    return F.zip_with(
        read_entries(text),
        F.coalesce(F.when(has_escaped_quote, masked_entries), F.array()),
        lambda entry, masked: F.when(masked.isNull() | masked.contains('"'), entry),
    )


def decoded_strings(well_formed: Column) -> Column:
    """Extract and unescape every key and string value in well-formed JSON, at any depth."""
    tokens = F.regexp_extract_all(well_formed, F.lit(_STRING_TOKEN), 0)
    json_array = F.concat(F.lit("["), F.array_join(tokens, ","), F.lit("]"))
    return F.from_json(json_array, "array<string>", READ_OPTIONS)


def compact_json(value: Column) -> Column:
    """Serialize ``value`` as JSON without whitespace, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_object(**fields: Column) -> Column:
    """Build a JSON object from ``fields``, preserving their order."""
    return compact_json(
        F.struct(*[value.alias(name) for name, value in fields.items()])
    )
