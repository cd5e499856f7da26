"""Table updates and deletes. Each returns the full new table with other columns unchanged."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import Keys, flag_matches, anti_join, union_by_name
from stewardry.frames.skew import is_broadcastable, estimate_num_partitions
from stewardry.functions.dates import timestamp_ntz_literal
from stewardry.functions.logic import holds, is_live


class Rewrite(NamedTuple):
    """The summary and resulting tables of a planned change."""

    summary: DataFrame
    tables: Mapping[str, DataFrame]


def update(rows: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Set columns where ``condition`` is true, evaluating all expressions on the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def soft_delete(rows: DataFrame, condition: Column, now: datetime) -> DataFrame:
    """Soft-delete live rows matching ``condition``. Already deleted rows keep their timestamp."""
    return update(
        rows,
        condition & is_live(),
        deleted=F.lit(True),
        deleted_date=timestamp_ntz_literal(now),
    )


def cascade_soft_delete(
    children: DataFrame, parents: DataFrame, on: Keys, prefilter: Column | None = None
) -> DataFrame:
    """Soft-delete the child rows of ``parents``. Child rows have no deletion timestamp.

    ``prefilter`` must be true for every live child of ``parents``. If ``parents`` is too large to
    broadcast, rows that fail the prefilter pass through without being shuffled.
    """

    def mark_deleted(rows: DataFrame) -> DataFrame:
        flagged = flag_matches(rows, parents, on, "_parent_deleted")
        return update(flagged, F.col("_parent_deleted"), deleted=F.lit(True)).drop(
            "_parent_deleted"
        )

    if prefilter is None or is_broadcastable(parents):
        return mark_deleted(children)
    return union_by_name(
        mark_deleted(children.filter(prefilter)), children.filter(~holds(prefilter))
    )


def hard_delete(rows: DataFrame, keys_to_delete: DataFrame, on: Keys) -> DataFrame:
    """Drop the rows whose key appears in ``keys_to_delete``."""
    return anti_join(rows, keys_to_delete, on, tasks=estimate_num_partitions(rows))
