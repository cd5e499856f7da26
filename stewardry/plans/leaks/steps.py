"""The two steps of the leak audit, exposed as read-only jobs for inspection."""

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import leaks, listings
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_table


def items_of_type(
    spark: SparkSession, data_dir: str, *, item_type: str = "Survey"
) -> DataFrame:
    """List the distinct items of one type in the API's mixed list of surveys and folders."""
    replies = parse_replies(load_table(spark, data_dir, "api_replies"), "survey_list")
    items = listings.get_items_with_id(replies, "survey_list")
    return listings.items_of_type(items, item_type).select("id", "name").distinct()


def email_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    server: str = policy.SERVER,
    language: str = policy.EXPORT_LANGUAGE,
) -> DataFrame:
    """Summarize the emails in each survey's latest export, including surveys the API omits."""
    exports = load_table(spark, data_dir, "survey_exports")
    return leaks.email_summary(leaks.extract_latest_emails(exports, language), server)
