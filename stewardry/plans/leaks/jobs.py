"""Job that audits published surveys for leaked email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.operators import leaks, listings
from stewardry.plans.run import Run
from stewardry.sources.tables import load_tables


def email_leak_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    server: str = policy.SERVER,
    language: str = policy.EXPORT_LANGUAGE,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan each listed survey's latest export for email addresses and link to affected surveys.

    The result includes surveys with no leaks. Surveys without an export cannot be checked: they
    have a null ``export_id`` and are written to the run's ``without_export`` folder. Exports are
    scanned without decoding; ``decoded_email_scan`` shows what that misses. With ``strict``, a
    failed or missing survey listing fails the job instead of producing a misleadingly clean audit.
    """
    tables = load_tables(spark, data_dir, "api_replies", "survey_exports")
    with Run(spark, "email_leak_audit", output_dir) as run:
        replies = run.read_replies(tables["api_replies"], "survey_list", strict=strict)
        items = listings.items_of_type(
            listings.get_items_with_id(replies, "survey_list")
        )
        surveys = items.select(F.col("id").alias("survey_id")).distinct()
        scan_results = surveys.join(
            leaks.extract_latest_emails(tables["survey_exports"], language),
            "survey_id",
            "left",
        )
        audit = run.record("audit", leaks.email_summary(scan_results, server))
        run.set_aside(
            "without_export",
            audit.filter(F.col("export_id").isNull()).select("survey_id"),
        )
    return audit
