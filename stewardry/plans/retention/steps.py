"""Individual response retention steps, exposed as read-only jobs for inspection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import retention, rewrites
from stewardry.sources.tables import load_table, load_tables


def expired_responses(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.RESPONSE_CUTOFF
) -> DataFrame:
    """Return the live responses last edited before the cutoff, unmodified."""
    return retention.expired_responses(load_table(spark, data_dir, "responses"), cutoff)


def soft_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.RESPONSE_CUTOFF,
    run_time: datetime = policy.RUN_TIME,
) -> DataFrame:
    """Return the full response table with expired responses soft-deleted."""
    responses = load_table(spark, data_dir, "responses")
    return rewrites.soft_delete(responses, retention.is_expired(cutoff), run_time)


def cascade_soft_delete(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.RESPONSE_CUTOFF
) -> DataFrame:
    """Return the full answer table with the answers of expired responses soft-deleted."""
    tables = load_tables(spark, data_dir, "responses", "response_answers")
    expired = retention.expired_responses(tables["responses"], cutoff)
    return rewrites.cascade_soft_delete(
        tables["response_answers"], expired, "response_id"
    )
