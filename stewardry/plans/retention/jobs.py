"""Jobs that delete expired responses, purge soft-deleted rows, and undo a retention run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.errors import InvalidSetting
from stewardry.functions.dates import is_before
from stewardry.operators import listings, retention
from stewardry.plans.run import Run
from stewardry.sources.tables import load_table, load_tables


def response_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.RESPONSE_CUTOFF,
    run_time: datetime = policy.RUN_TIME,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Soft-delete the responses last edited before a cutoff, together with their answers.

    Both tables are published atomically, so readers never see an expired response with live
    answers. Previously deleted responses keep their deletion timestamp. Returns every response in
    its resulting state, with counts of the answers that this run flagged and left live.
    """
    tables = load_tables(spark, data_dir, "responses", "response_answers")
    with Run(spark, "response_retention", output_dir, preview=preview) as run:
        expired_ids = run.record(
            "expired", retention.get_expired_ids(tables["responses"], cutoff)
        )
        expired_count = expired_ids.count()
        run.report(responses_changed=expired_count)
        rewrite = retention.expire_responses(tables, expired_ids, cutoff, run_time)
        run.publish(rewrite.tables if expired_count else {}, tables.snapshot)
    return rewrite.summary


def response_bulk_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.LISTED_RESPONSE_CUTOFF,
    max_ids: int | None = None,
    strict: bool = False,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Find expired responses in the landed API pages, and enqueue bulk deletes per survey.

    Use this for installations without database access. A response listed multiple times is expired
    if any of its duplicates is. Returns one request per survey; set ``max_ids`` if a survey has
    too many ids for one call. With ``strict``, an incomplete pull fails the job.
    """
    api_replies = load_table(spark, data_dir, "api_replies")
    with Run(spark, "response_bulk_delete", output_dir, preview=preview) as run:
        replies = run.read_replies(api_replies, "surveys", "responses", strict=strict)
        responses = listings.listed_responses(replies)
        id_ranges = run.record(
            "old_ids",
            retention.group_ids_by_range(responses, is_before("last_edit", cutoff)),
        )
        total_count, expired_count = id_ranges.agg(
            F.sum("responses"), F.sum(F.size("ids"))
        ).first()
        run.count(surveys=listings.get_listed_survey_ids(replies))
        run.report(responses=total_count or 0, old_responses=expired_count or 0)

        batches = run.record(
            "deletions", retention.build_batches_from_ranges(id_ranges, max_ids)
        )
        run.enqueue(retention.plan_bulk_deletes(batches))
    return batches.select(
        "survey_id", "response_count", F.lit("POST").alias("method"), "path", "body"
    )


def delete_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.RESPONSE_CUTOFF,
    batch_size: int = policy.BATCH_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Split each survey's expired responses into bulk-delete requests of a bounded size.

    Batching supports surveys of any size. Expired responses with a null ``survey_id`` have no
    request path, and are written to the run's ``without_survey`` folder instead.
    """
    expired = retention.expired_responses(
        load_table(spark, data_dir, "responses"), cutoff
    )
    with Run(spark, "delete_batches", output_dir) as run:
        batches = run.record("deletions", retention.delete_batches(expired, batch_size))
        run.enqueue(retention.plan_bulk_deletes(batches))
        run.set_aside("without_survey", expired.filter(F.col("survey_id").isNull()))
    return batches


def soft_delete_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = policy.RUN_TIME,
    grace_days: int = policy.PURGE_GRACE_DAYS,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Hard-delete the soft-deleted surveys and responses whose grace period has elapsed.

    Deletes cascade from surveys to responses to answers. Rows without a deletion timestamp never
    qualify on their own. Returns each removal with its reason and answer count.
    """
    if grace_days < 0:
        raise InvalidSetting("the grace period cannot be negative")
    tables = load_tables(
        spark, data_dir, "content_objects", "responses", "response_answers"
    )
    candidates = retention.get_purge_candidates(
        tables, run_time - timedelta(days=grace_days)
    )
    with Run(spark, "soft_delete_purge", output_dir, preview=preview) as run:
        removals = run.record("removals", candidates)
        run.publish(retention.apply_purge(tables, removals), tables.snapshot)
    return removals


def retention_undo(
    spark: SparkSession,
    data_dir: str,
    *,
    stamp: datetime = datetime(2024, 5, 15, 3),
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Restore the responses deleted by one retention run, identified by its timestamp ``stamp``.

    Answers have no deletion timestamp, so all deleted answers of those responses are restored too.
    Returns the restored responses.
    """
    tables = load_tables(spark, data_dir, "responses", "response_answers")
    with Run(spark, "retention_undo", output_dir, preview=preview) as run:
        restored = run.record(
            "restored", retention.get_responses_deleted_at(tables, stamp)
        )
        run.publish(
            retention.restore_responses(tables, restored, stamp), tables.snapshot
        )
    return restored
