"""Upsert newly fetched API records into the copies of the database tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import latest_per_key, lookup, alias_columns, union_by_name
from stewardry.frames.skew import repartition_by_keys, estimate_num_partitions
from stewardry.functions.logic import any_of, holds, is_non_empty
from stewardry.functions.names import identity_key
from stewardry.operators.listings import CONTACT_DETAILS, get_items_with_id
from stewardry.operators.rewrites import update


def _upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    update_condition: Column,
    insert_values: Mapping[str, Column],
) -> DataFrame:
    """Upsert ``source`` into ``target``, setting each row's ``action``: kept, updated or inserted.

    ``source`` must have one row per key, exposed to ``update_condition`` as the struct ``pulled``.
    """
    num_partitions = estimate_num_partitions(target, source)
    source_values = source.select(key, F.struct(*columns).alias("pulled"))
    joined = lookup(target, source_values, key, tasks=num_partitions)
    should_update = holds(F.col("pulled").isNotNull() & update_condition)
    with_action = joined.withColumn(
        "action", F.when(should_update, "updated").otherwise("kept")
    )
    merged = update(
        with_action, should_update, **{name: F.col("pulled")[name] for name in columns}
    )
    existing_keys = repartition_by_keys(
        target.select(key).distinct(), [key], num_partitions
    )
    new_rows = repartition_by_keys(source, [key], num_partitions).join(
        existing_keys, key, "left_anti"
    )
    inserted = new_rows.select(
        key, *columns, *alias_columns(**insert_values, action=F.lit("inserted"))
    )
    return union_by_name(merged.drop("pulled"), inserted)


def extract_latest_responses(replies: DataFrame) -> DataFrame:
    """Return ``last_edit`` and ``survey_id`` from the latest record per listed ``response_id``."""
    items = get_items_with_id(replies, "responses").select(
        F.col("id").alias("response_id"), "survey_id", "last_edit", "reply_id"
    )
    return latest_per_key(items, "response_id", ["last_edit", "reply_id"]).drop(
        "reply_id"
    )


def merge_responses(responses: DataFrame, source: DataFrame) -> DataFrame:
    """Insert new responses, and update ``last_edit`` only where the source value is newer."""
    target_edit = F.col("last_edit")
    source_edit = F.col("pulled.last_edit")
    is_newer = source_edit.isNotNull() & (
        target_edit.isNull() | (target_edit < source_edit)
    )
    insert_values = {"survey_id": F.col("survey_id"), "deleted": F.lit(False)}
    return _upsert(
        responses, source, "response_id", ["last_edit"], is_newer, insert_values
    )


def merge_contacts(credentials: DataFrame, contacts: DataFrame) -> DataFrame:
    """Insert new contacts, and update the details on every credential of each listed contact."""
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col("pulled")[name]) for name in CONTACT_DETAILS
    )
    return _upsert(
        credentials.select("*", identity_key("unique_identifier")),
        contacts.filter(is_non_empty("identity_key")),
        "identity_key",
        CONTACT_DETAILS,
        has_changed,
        {"unique_identifier": F.col("contact_id")},
    ).drop("identity_key")
