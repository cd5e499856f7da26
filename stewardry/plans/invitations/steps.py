"""Read-only step for inspecting invitation campaign requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import invitations
from stewardry.sources.tables import load_table


def campaign_requests(
    spark: SparkSession, data_dir: str, *, run_time: datetime = policy.RUN_TIME
) -> DataFrame:
    """Return the four requests for each uploaded campaign. A missing survey yields a null path."""
    return invitations.campaign_requests(
        load_table(spark, data_dir, "campaigns"), run_time
    )
