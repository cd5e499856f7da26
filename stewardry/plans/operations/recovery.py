"""Recovery from interrupted snapshot publishing and request delivery."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy, storage
from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import alias_columns, union_by_name
from stewardry.operators import activity, listings, retention, roles
from stewardry.operators.requests import RequestPlan
from stewardry.operators.rewrites import soft_delete
from stewardry.plans.retention.jobs import delete_batches, response_retention
from stewardry.plans.run import Run
from stewardry.sinks.outbox import read_outbox
from stewardry.snapshots import Draft
from stewardry.sources.tables import Tables, load_tables

_RETENTION_TABLES = ("responses", "response_answers")
# An initial plan, a broader plan, a revert to the initial plan, and an unchanged rerun.
_CUTOFF_SEQUENCE = (
    policy.RESPONSE_CUTOFF,
    policy.LISTED_RESPONSE_CUTOFF,
    policy.RESPONSE_CUTOFF,
    policy.RESPONSE_CUTOFF,
)


def snapshot_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.RESPONSE_CUTOFF,
    run_time: datetime = policy.RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a crash during retention to verify that storage never exposes a partial update.

    On a published copy of the two tables, retention is aborted between its two writes, then
    restarted, then rerun. Returns the row counts visible to a reader after each phase.
    """
    source = load_tables(spark, data_dir, *_RETENTION_TABLES)
    if output_dir and storage.qualify_path(spark, output_dir) == source.snapshot.root:
        raise InvalidSetting("a rehearsal must not publish into the data folder itself")
    with Run(spark, "snapshot_restart", output_dir) as run:

        def load_published_tables() -> Tables:
            return load_tables(spark, run.output_dir, *_RETENTION_TABLES)

        run.publish(source, source.snapshot)
        copied_tables = load_published_tables()
        updated_responses = soft_delete(
            copied_tables["responses"], retention.is_expired(cutoff), run_time
        )
        Draft(copied_tables.snapshot).write("responses", updated_responses)
        tables_by_phase = {"after_stop": load_published_tables()}

        for phase in ("after_restart", "after_rerun"):
            folder = run.output_dir
            response_retention(
                spark, folder, cutoff=cutoff, run_time=run_time, output_dir=folder
            )
            tables_by_phase[phase] = load_published_tables()
    return union_by_name(
        *[
            df.agg(
                F.lit(phase).alias("moment"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_if("deleted").alias("deleted_rows"),
            )
            for phase, tables in tables_by_phase.items()
            for name, df in tables.items()
        ]
    )


def outbox_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    outbox_dir: str | None = None,
    response_cutoff: datetime = policy.LISTED_RESPONSE_CUTOFF,
    activity_cutoff: datetime = policy.ACTIVITY_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Use delivery receipts to determine which bulk deletions and demotions must be retried.

    ``outbox_dir`` is the outbox whose delivery was interrupted. If omitted, the requests of both
    ``response_bulk_delete`` and ``least_privilege`` are replanned into the output folder's outbox.
    Requests without a successful receipt are returned and replace the ``retry`` outbox's plan.
    """
    tables = load_tables(spark, data_dir, "api_replies", *activity.ACTIVITY_TABLES)
    should_replan = outbox_dir is None
    with Run(spark, "outbox_resume", output_dir) as run:
        if should_replan:
            replies = run.read_replies(
                tables["api_replies"], "surveys", "responses", "contacts"
            )
            # Wait for the quarantine task to populate the cache, to avoid parsing the replies twice.
            run.catch_up()
            responses = listings.listed_responses(replies)
            expired = retention.expired_responses(
                responses, response_cutoff, live_only=False
            )
            deletions = retention.delete_batches(expired)
            actors = activity.actors_since(tables, activity_cutoff)
            inactive = roles.inactive_contacts(
                listings.extract_latest_contacts(replies), actors, protected
            )
            demotions = roles.build_role_updates(inactive, policy.ROLES_AFTER_DEMOTION)
            deletion_plan = retention.plan_bulk_deletes(deletions)
            demotion_plan = roles.plan_role_updates(demotions)
            requests = run.once(
                union_by_name(deletion_plan.requests, demotion_plan.requests)
            )
            run.enqueue(
                RequestPlan(
                    requests, deletion_plan.supersedes | demotion_plan.supersedes
                )
            )
            outbox_dir = f"{run.output_dir}/outbox"

        # The plan above has one request per survey and contact, and supersedes all earlier ones.
        unconfirmed = listings.get_unconfirmed_requests(
            read_outbox(spark, outbox_dir),
            tables["api_replies"],
            one_per_entity=should_replan,
        )
        pending = run.record("pending", unconfirmed)
        run.enqueue(RequestPlan(pending, supersedes=F.lit(True)), outbox="retry")
    return pending.select("resource", "entity_key", "path", "attempts", "last_status")


def outbox_replan(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = _CUTOFF_SEQUENCE,
    batch_size: int = policy.BATCH_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``delete_batches`` for each cutoff in order, and report how the pending requests change.

    Returns, per run and survey, whether its requests are ``new``, ``withdrawn``, ``unchanged`` or
    ``replaced``, and how many requests and ids are pending afterwards. The outbox must be new.
    """
    with Run(spark, "outbox_replan", output_dir) as run:
        folder = run.output_dir
        if not cutoffs or storage.exists(spark, f"{folder}/outbox"):
            raise InvalidSetting(
                "give at least one cutoff, and an output folder without an outbox"
            )
        history = []
        for run_no, cutoff in enumerate(cutoffs, 1):
            delete_batches(
                spark, data_dir, cutoff=cutoff, batch_size=batch_size, output_dir=folder
            )
            history.append(
                read_outbox(spark, f"{folder}/outbox").withColumn(
                    "after", F.lit(run_no)
                )
            )
        return run.record(
            "changes",
            _changes(union_by_name(*history)).filter(F.col("run_no") <= len(cutoffs)),
        )


def _changes(history: DataFrame) -> DataFrame:
    """Compare the bulk-delete requests pending before and ``after`` each run."""
    is_after = F.col("after") == F.col("run_no")
    id_count = F.json_array_length(F.get_json_object("body", "$.response_ids"))
    per_body = (
        history.withColumn("run_no", F.explode(F.array("after", F.col("after") + 1)))
        .groupBy(
            "run_no",
            F.col("entity_key").cast("long").alias("survey_id"),
            F.sha2("body", 256),
        )
        .agg(
            F.bool_or(~is_after).alias("before"),
            F.count_if(is_after).alias("requests"),
            F.sum(F.when(is_after, id_count).otherwise(0)).alias("ids"),
        )
    )
    was_pending = F.col("before")
    is_pending = F.col("requests") > 0
    change_type = (
        F.when(~F.bool_or(was_pending), "new")
        .when(~F.bool_or(is_pending), "withdrawn")
        .when(F.bool_and(was_pending & is_pending), "unchanged")
        .otherwise("replaced")
    )
    return per_body.groupBy("run_no", "survey_id").agg(
        *alias_columns(
            change=change_type,
            pending_requests=F.sum("requests"),
            pending_ids=F.sum("ids"),
        )
    )
