"""Completeness checks for API pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators.listings import (
    JOBS_BY_RESOURCE,
    get_listing_states,
    get_pagination_progress,
)
from stewardry.plans.run import Run
from stewardry.sources.replies import parse_pages
from stewardry.sources.tables import load_table


def listing_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated listing for missing pages and for its terminating empty page.

    Run this before any job that deletes based on a listing. ``resume_page`` is the page to resume
    fetching from.
    """
    return get_pagination_progress(
        parse_pages(load_table(spark, data_dir, "api_replies"))
    )


def pull_gate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report whether each required listing is complete and which jobs it ``blocks``.

    A blocked job fails if run with ``strict``. Listings that are ``absent`` or ``broken`` are
    written to the run's ``pull_again`` folder.
    """
    api_replies = load_table(spark, data_dir, "api_replies")
    is_complete = F.col("state") == "complete"
    blocked_jobs = F.when(is_complete, F.array())
    for resource, jobs in JOBS_BY_RESOURCE.items():
        blocked_jobs = blocked_jobs.when(
            F.col("resource") == resource, F.lit(sorted(jobs))
        )
    with Run(spark, "pull_gate", output_dir) as run:
        states = get_listing_states(run.read_replies(api_replies, *JOBS_BY_RESOURCE))
        report = run.record("lists", states.withColumn("blocks", blocked_jobs))
        run.set_aside("pull_again", report.filter(~is_complete))
    return report
