"""Read-only steps that list the active users and logins used by the access rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import activity
from stewardry.operators.activity import ACTIVITY_TABLES
from stewardry.sources.tables import load_table, load_tables


def actors_since(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.ACTIVITY_CUTOFF
) -> DataFrame:
    """List users with admin activity after the cutoff, attributing style edits to the editor."""
    return activity.actors_since(
        load_tables(spark, data_dir, *ACTIVITY_TABLES),
        cutoff,
        activity.DATED_ACTIVITY_RULES,
    )


def actors_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with admin activity at any time, including folder creation and account edits."""
    return activity.actors_ever(load_tables(spark, data_dir, *ACTIVITY_TABLES))


def recent_logins(
    spark: SparkSession, data_dir: str, *, login_cutoff: datetime = policy.LOGIN_CUTOFF
) -> DataFrame:
    """List the login rows after the cutoff."""
    return activity.recent_logins(
        load_table(spark, data_dir, "login_activity"), login_cutoff
    )
