"""Jobs that validate landed API replies and upsert their records into the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import union_by_name
from stewardry.functions.logic import is_non_empty
from stewardry.operators import leaks, listings, merges
from stewardry.plans.ingest.loaders import load_export_files
from stewardry.plans.run import Run
from stewardry.sinks.files import write_documents
from stewardry.sources.replies import parse_replies, extract_reply_items
from stewardry.sources.tables import load_table, load_tables

# Date column that determines the age of each survey child resource.
CHILD_DATE_COLUMNS = {"responses": "last_edit", "invitations": "last_sent"}


def reply_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate all landed replies, marking each as passed or quarantined.

    Replies are written to the run's ``replies`` folder, partitioned by ``verdict`` and
    ``resource``. Returns the quarantined replies with their ``reason`` and a ``recovered`` flag
    that is true if a retry of the same call succeeded.
    """
    replies = parse_replies(load_table(spark, data_dir, "api_replies"), once=True)
    verdict = F.when(F.col("entries").isNull(), "quarantined").otherwise("passed")
    with Run(spark, "reply_quarantine", output_dir) as run:
        classified = replies.withColumn("verdict", verdict).drop("entries")
        classified = run.record(
            "replies", classified, partition_by=["verdict", "resource"]
        )
    # Empty partition values are read back as null. Resource is never null, so restore them.
    failed_calls = listings.get_failed_calls(classified.fillna({"resource": ""}))
    return failed_calls.select("reply_id", "resource", "reason", "recovered")


def child_page_load(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten the response and invitation pages of the listed surveys into typed rows.

    Rows are written to the run's ``items`` folder, partitioned by resource. Redelivered pages are
    deduplicated, but items that the server listed twice are preserved.
    """
    api_replies = load_table(spark, data_dir, "api_replies")
    with Run(spark, "child_page_load", output_dir) as run:
        replies = run.read_replies(
            api_replies, "surveys", *CHILD_DATE_COLUMNS, once=True, strict=strict
        )
        pages = listings.filter_listed_survey_replies(replies)
        item_dfs = [
            extract_reply_items(pages, resource).select(
                "reply_id",
                "item_pos",
                "resource",
                "survey_id",
                F.col("id").alias("item_id"),
                F.col(date_col).alias("item_date"),
            )
            for resource, date_col in CHILD_DATE_COLUMNS.items()
        ]
        return run.record("items", union_by_name(*item_dfs), partition_by=["resource"])


def response_page_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Upsert the pulled response pages into the response table so retention uses the latest edit.

    Returns every response after the upsert with its action: ``kept``, ``updated`` or ``inserted``.
    """
    tables = load_tables(spark, data_dir, "api_replies", "responses")
    with Run(spark, "response_page_upsert", output_dir, preview=preview) as run:
        replies = run.read_replies(tables["api_replies"], "responses")
        updates = run.record("pulled", merges.extract_latest_responses(replies))
        merged = run.once(merges.merge_responses(tables["responses"], updates))
        run.publish({"responses": merged.drop("action")}, tables.snapshot)
    return merged.select("response_id", "survey_id", "last_edit", "deleted", "action")


def contact_page_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Upsert the latest pulled contact record for each username into the credentials table.

    Returns every row after the upsert with its action: ``kept``, ``updated`` or ``inserted``.
    """
    tables = load_tables(spark, data_dir, "api_replies", "credentials")
    with Run(spark, "contact_page_upsert", output_dir, preview=preview) as run:
        replies = run.read_replies(tables["api_replies"], "contacts")
        updates = run.record("pulled", listings.extract_latest_contacts(replies))
        merged = run.once(merges.merge_contacts(tables["credentials"], updates))
        run.publish({"credentials": merged.drop("action")}, tables.snapshot)
    return merged.select(
        "unique_identifier", *listings.CONTACT_DETAILS, "created", "action"
    )


def archive_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = policy.EXPORT_LANGUAGE,
    shards: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each survey's latest export to a separate file and return the exports as read back.

    Files are written to the run's ``exports`` folder, hash-partitioned into ``shards`` subfolders.
    Surveys whose latest export is empty are skipped.
    """
    exports = load_table(spark, data_dir, "survey_exports")
    latest_exports = leaks.scan_latest_exports(
        exports, language, content=F.col("content")
    )
    shard = F.pmod(F.hash("survey_id"), F.lit(shards))
    file_path = F.format_string("%d/survey_id=%d.json", shard, "survey_id")
    documents = latest_exports.filter(is_non_empty("content")).withColumn(
        "name", file_path
    )
    with Run(spark, "archive_exports", output_dir) as run:
        run.export("exports", documents, write_documents)
    return load_export_files(spark, run.folder("exports"))
