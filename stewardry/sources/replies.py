"""Parse landed replies from the platform's API into typed rows.

A reply is usable if its status is 200 and its entire body is well-formed JSON with the expected
top-level structure. An unusable reply yields no items, even if a truncated page is partly readable.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.frames.keyed import with_columns_no_inline
from stewardry.frames.skew import ensure_parallelism
from stewardry.functions.dates import parse_utc
from stewardry.functions.json_text import (
    READ_OPTIONS,
    array_entries,
    is_well_formed,
    object_entries,
    page_entries,
)
from stewardry.schemas import FLAG, ID, TEXT, TIME, record

# Item schema for each resource. Fields not listed here are ignored.
ITEM_SCHEMAS = {
    "surveys": record(id=ID, name=TEXT, created_date=TIME),
    "dashboards": record(id=ID, name=TEXT, modified_date=TIME),
    "unused_styles": record(id=ID, name=TEXT, created_date=TIME, is_editable=FLAG),
    "invitations": record(id=ID, name=TEXT, last_sent=TIME),
    "responses": record(id=ID, last_edit=TIME),
    "contacts": record(
        id=TEXT, email=TEXT, phone_sms=TEXT, status=TEXT, is_email_verified=FLAG
    ),
    "survey_list": record(id=ID, name=TEXT, list_item_type=TEXT),
    "recipient_results": record(email=TEXT, status=TEXT),
}

# Resources whose body is a top-level array instead of a page, and receipts, which have no body.
_ARRAY_READERS = {
    "contact_roles": array_entries,
    "recipient_results": partial(object_entries, array_entries),
}
RECEIPT_RESOURCES = ("bulk_delete", "role_update", "group_member")


def parse_replies(
    api_replies_df: DataFrame, *resources: str, once: bool = False
) -> DataFrame:
    """Parse the replies for ``resources`` (default: all except receipts).

    Adds ``entries``, the items of a usable reply as strings, and ``reason``, why a reply is
    unusable. Exactly one of the two is null. ``once`` deduplicates redelivered replies, at the cost
    of a shuffle.
    """
    resource = F.col("resource")
    status = F.col("http_status")
    body = F.col("body")
    resource_filter = (
        resource.isin(*resources) if resources else ~resource.isin(*RECEIPT_RESOURCES)
    )
    entries = F.when(status == 200, _parse_entries(body, resources))
    reason = (
        F.when(F.col("entries").isNotNull(), F.lit(None))
        .when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .otherwise(body_error_reason(body))
    )
    replies_df = api_replies_df.filter(resource_filter)
    replies_df = replies_df.distinct() if once else ensure_parallelism(replies_df)
    return with_columns_no_inline(replies_df, entries=entries).withColumn(
        "reason", reason
    )


def parse_pages(api_replies_df: DataFrame) -> DataFrame:
    """Add ``entries`` to every reply; it is null unless the reply is a usable page of a list."""
    entries = F.when(F.col("http_status") == 200, page_entries(F.col("body")))
    return with_columns_no_inline(ensure_parallelism(api_replies_df), entries=entries)


def _parse_entries(body: Column, resources: Sequence[str]) -> Column:
    """Parse each body in its resource's format, adding only the required parsers to the plan."""
    entries = F.lit(None)
    if not resources or set(resources) - set(_ARRAY_READERS):
        entries = object_entries(page_entries, body)
    for resource, parse in _ARRAY_READERS.items():
        if not resources or resource in resources:
            entries = F.when(F.col("resource") == resource, parse(body)).otherwise(
                entries
            )
    return entries


def body_error_reason(body: Column) -> Column:
    """Return the error reason for a body whose entries could not be parsed."""
    return (
        F.when(body.isNull() | (body == ""), "empty_body")
        .when(~is_well_formed(body), "malformed_json")
        .otherwise("wrong_shape")
    )


def usable(replies_df: DataFrame, resource: str) -> DataFrame:
    """Filter parsed replies to the usable ones for ``resource``."""
    return replies_df.filter(
        (F.col("resource") == resource) & F.col("entries").isNotNull()
    )


def unusable(replies_df: DataFrame) -> DataFrame:
    """Filter parsed replies or pages to the unusable ones, keeping their ``reason``."""
    return replies_df.filter(F.col("entries").isNull()).drop("entries")


def flatten_items(pages_df: DataFrame, item_schema: StructType) -> DataFrame:
    """Explode pages into one row per entry: page columns, 1-based ``item_pos`` and item fields.

    Timestamps are converted to UTC. Missing or unparseable fields are null.
    """
    raw_schema = record(
        **{f.name: TEXT if f.dataType == TIME else f.dataType for f in item_schema}
    )
    parsed = F.transform(
        "entries", lambda entry: F.from_json(entry, raw_schema, READ_OPTIONS)
    )
    item = F.col("item")
    item_cols = [
        (parse_utc(item[f.name]) if f.dataType == TIME else item[f.name]).alias(f.name)
        for f in item_schema
    ]
    page_cols = [
        name for name in pages_df.columns if name not in ("body", "entries", "reason")
    ]
    return pages_df.select(
        *page_cols, F.posexplode(parsed).alias("index", "item")
    ).select(*page_cols, (F.col("index") + 1).alias("item_pos"), *item_cols)


def extract_reply_items(replies_df: DataFrame, resource: str) -> DataFrame:
    """Extract typed items from a resource's parsed replies, without deduplicating redeliveries."""
    return flatten_items(usable(replies_df, resource), ITEM_SCHEMAS[resource])


def is_success() -> Column:
    """Return a predicate that is true for receipts of successful (HTTP 2xx) requests."""
    return F.col("http_status").between(200, 299)
