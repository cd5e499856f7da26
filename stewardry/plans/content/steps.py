"""Read-only steps for inspecting individual content retention rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import content
from stewardry.sources.tables import load_table


def _load_expired_content(
    spark: SparkSession, data_dir: str, cutoff: datetime, kind: str
) -> DataFrame:
    (rule,) = content.get_retention_rules([kind])
    expired = content.find_expired_content(
        load_table(spark, data_dir, "content_objects"), cutoff, [kind]
    )
    return expired.select(
        "object_id", "name", "parent_id", "created_by", rule.date_column
    )


def expired_invitations(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """List the invitations last sent before the cutoff. Unsent invitations never expire."""
    return _load_expired_content(spark, data_dir, cutoff, "invitation")


def expired_reports(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """List the dashboards last edited before the cutoff. Other reports never expire."""
    return _load_expired_content(spark, data_dir, cutoff, "report")


def expired_surveys(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """List the live surveys created before the cutoff."""
    return _load_expired_content(spark, data_dir, cutoff, "survey")


def expired_styles(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """List the unused, editable styles created before the cutoff, except the one named Default."""
    return _load_expired_content(spark, data_dir, cutoff, "style")


def content_purge_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.CONTENT_CUTOFF,
    kinds: Sequence[str] = content.KINDS,
) -> DataFrame:
    """Build the deletion plan from the content table, for comparison with the API listing.

    ``path`` is null for invitations without a survey ID.
    """
    return content.content_purge_plan(
        load_table(spark, data_dir, "content_objects"), cutoff, kinds
    )


def hard_delete(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """Return the content table without the rows that retention would hard-delete."""
    return content.drop_hard_deleted(
        load_table(spark, data_dir, "content_objects"), cutoff
    )
