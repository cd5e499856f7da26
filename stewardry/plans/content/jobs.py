"""Jobs that delete expired invitations, dashboards, surveys and styles via the API or the table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import content, listings
from stewardry.plans.run import Run
from stewardry.sources.tables import load_table, load_tables


def content_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.CONTENT_CUTOFF,
    kinds: Sequence[str] = content.KINDS,
    strict: bool = False,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Find expired content in the landed API pages and enqueue its delete requests.

    Expiry is based on the last sent date for invitations, the last edit date for dashboards, and
    the creation date for surveys and unused styles. Only surveys can be restored, so preview the
    counts before confirming the ``kinds`` to delete. With ``strict``, an incomplete pull fails
    the job.
    """
    api_replies = load_table(spark, data_dir, "api_replies")
    zero_counts = {rule.kind: 0 for rule in content.get_retention_rules(kinds)}
    with Run(spark, "content_retention", output_dir, preview=preview) as run:
        replies = run.read_replies(
            api_replies, *listings.CONTENT_RESOURCES, strict=strict
        )
        plan = content.content_purge_plan(
            listings.extract_listed_content(replies), cutoff, kinds
        )
        plan = run.record("deletions", plan.drop("survey_id").distinct())
        run.report(items=zero_counts | dict(plan.groupBy("kind").count().collect()))
        run.enqueue(content.plan_delete_requests(plan, kinds))
    return plan


def content_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.CONTENT_CUTOFF,
    run_time: datetime = policy.RUN_TIME,
    kinds: Sequence[str] = content.KINDS,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Purge expired objects from the content table.

    Invitations, dashboards and styles are hard-deleted; surveys are soft-deleted. A survey expires
    based on its creation date, even if it is still in use: see ``survey_purge_impact``.
    Returns every object with the ``action`` taken on it.
    """
    tables = load_tables(spark, data_dir, "content_objects")
    rewrite = content.purge_content(tables["content_objects"], cutoff, run_time, kinds)
    with Run(spark, "content_purge", output_dir, preview=preview) as run:
        run.publish(rewrite.tables, tables.snapshot)
    return rewrite.summary
