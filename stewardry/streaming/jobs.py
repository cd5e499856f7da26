"""Streaming jobs that update their results incrementally as input arrives.

Each job can be stopped at any time and restarted with the same ``output_dir``. Results do not
depend on restarts, arrival order or micro-batch boundaries. Lookups from static tables are computed
once at startup. Each batch prefilters them to its own keys before joining, so only the rows
relevant to that batch are shuffled.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import (
    latest_per_key,
    lookup,
    flag_matches,
    bloom_prefilter,
    union_by_name,
)
from stewardry.frames.ranges import build_id_range_filter
from stewardry.functions.dates import is_after, is_before
from stewardry.functions.logic import holds
from stewardry.functions.names import matches_any_name, to_name_keys
from stewardry.functions.text import extract_distinct_emails
from stewardry.operators import activity, captures, invitations, leaks, listings, roles
from stewardry.operators.requests import edit_url
from stewardry.operators.rewrites import update
from stewardry.sources.replies import parse_replies, unusable, usable
from stewardry.sources.tables import load_table, load_tables
from stewardry.storage import materialize
from stewardry.streaming.feeds import Feed, Pace
from stewardry.streaming.store import Store, StoredTable

# Number of salt buckets for the first stage of alert deduplication.
ALERT_BUCKETS = 64


def _merge_listed_responses(rows: DataFrame) -> DataFrame:
    return rows.groupBy("response_id").agg(
        F.max_by("survey_id", "reply_id").alias("survey_id"),
        F.max("last_edit").alias("last_edit"),
        F.sum("replies").alias("replies"),
        holds(F.max_by("is_old", "last_edit")).alias("is_old"),
        F.max("reply_id").alias("reply_id"),
    )


def _merge_overlay(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "answer_id", captures.CAPTURE_ORDER)


def _merge_last_logins(rows: DataFrame) -> DataFrame:
    return rows.groupBy("identity_key").agg(
        F.max("last_login").alias("last_login"),
        F.max_by("qualifies", "last_login").alias("qualifies"),
    )


def _merge_daily_logins(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("logins", "identities")]
    return rows.groupBy("login_day", "is_admin").agg(*sums)


def _merge_warning_totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("replies", "entries", "warnings")]
    return rows.groupBy("campaign_key").agg(
        *sums, F.max("last_reply").alias("last_reply")
    )


LISTED_RESPONSES = StoredTable("listed_responses", _merge_listed_responses)
QUARANTINE = StoredTable("quarantine")
CLASSIFIED_ANSWERS = StoredTable("answers")
CAPTURED_ANSWERS = StoredTable("captured_answers", _merge_overlay)
LAST_LOGINS = StoredTable("last_logins", _merge_last_logins)
DAILY_LOGINS = StoredTable("daily_logins", _merge_daily_logins)
WARNING_TOTALS = StoredTable("warning_totals", _merge_warning_totals)


def _parse_new_replies(batch_df: DataFrame, store: Store, resource: str) -> DataFrame:
    """Deduplicate replies within and across batches, then parse the new ones."""
    dated_df = batch_df.withColumn("day", F.col("received_at").cast("date"))
    new_replies = store.first_seen("seen_replies", dated_df, ["reply_id"]).drop("day")
    return store.reuse(parse_replies(new_replies, resource))


def stream_response_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.LISTED_RESPONSE_CUTOFF,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert responses from incoming API pages, flagging those last edited before the cutoff.

    Each response takes the latest edit time among its duplicates and the survey from its latest
    page. Unusable replies are written to the ``quarantine`` table.
    """
    feed = Feed(
        spark, data_dir, "api_replies", "stream_response_pages", output_dir, pace
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        replies = _parse_new_replies(batch_df, store, "responses")
        response_updates = (
            listings.get_items_with_id(replies, "responses")
            .groupBy(F.col("id").alias("response_id"), "reply_id", "survey_id")
            .agg(F.max("last_edit").alias("last_edit"), F.lit(1).alias("replies"))
            .withColumn("is_old", is_before("last_edit", cutoff))
        )
        store.upsert(LISTED_RESPONSES, response_updates)
        store.upsert(QUARANTINE, unusable(replies))

    pages = feed.rows.filter(F.col("resource") == "responses")
    return (
        feed.fold(pages, process_batch, cutoff=cutoff)
        .read(LISTED_RESPONSES)
        .drop("reply_id")
    )


def stream_capture_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of answers overridden by incoming device captures.

    A late-arriving capture never overwrites a newer one.
    """
    answers = load_table(spark, data_dir, "response_answers")
    feed = Feed(
        spark, data_dir, "device_captures", "stream_capture_overlay", output_dir, pace
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        updates = captures.captured_answers(
            answers, store.reuse(captures.get_latest_captures(batch_df))
        )
        store.upsert(
            CAPTURED_ANSWERS,
            updates.select(
                "answer_id", "answer", "capture_id", "changed", "captured_at"
            ),
        )

    return (
        feed.fold(feed.rows, process_batch).read(CAPTURED_ANSWERS).drop("captured_at")
    )


def stream_answer_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.RESPONSE_CUTOFF,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Enforce retention by soft-deleting incoming answers whose response is deleted or expired.

    Every answer is appended to the ``answers`` table with its ``outcome``: ``orphan``,
    ``already_deleted``, ``flagged`` or ``live``.
    """
    is_deleted_or_expired = holds(F.col("deleted") | is_before("last_edit", cutoff))
    responses = load_table(spark, data_dir, "responses")
    parents = materialize(
        responses.select("response_id", is_deleted_or_expired.alias("gone"))
    )
    feed = Feed(
        spark, data_dir, "response_answers", "stream_answer_cascade", output_dir, pace
    )
    outcome = (
        F.when(F.col("gone").isNull(), "orphan")
        .when(F.col("deleted"), "already_deleted")
        .when(F.col("gone"), "flagged")
        .otherwise("live")
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        batch_df = store.reuse(batch_df)
        batch_parents = bloom_prefilter(
            parents.filter(build_id_range_filter(batch_df, "response_id")),
            batch_df,
            "response_id",
        )
        classified_df = (
            lookup(batch_df, batch_parents, "response_id")
            .withColumn("outcome", outcome)
            .drop("gone")
        )
        store.upsert(
            CLASSIFIED_ANSWERS,
            update(classified_df, F.col("outcome") == "flagged", deleted=F.lit(True)),
        )

    answers = feed.fold(feed.rows, process_batch, cutoff=cutoff).read(
        CLASSIFIED_ANSWERS
    )
    return answers.select("answer_id", "response_id", "outcome", "deleted")


def stream_qualified_admins(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each user's last login and whether they qualify as an admin."""
    actions = activity.actions(
        load_tables(spark, data_dir, *activity.ACTIVITY_TABLES),
        activity.ALL_ACTIVITY_RULES,
    )
    unprotected_actions = actions.filter(~matches_any_name("identity_key", protected))
    actors = materialize(unprotected_actions.select("identity_key").distinct())
    feed = Feed(
        spark, data_dir, "login_activity", "stream_qualified_admins", output_dir, pace
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        logins = store.reuse(activity.last_logins(batch_df))
        users = flag_matches(
            logins,
            bloom_prefilter(actors, logins, "identity_key"),
            "identity_key",
            "acted",
        )
        qualifies = F.col("acted") & is_after("last_login", login_cutoff)
        store.upsert(
            LAST_LOGINS, users.withColumn("qualifies", qualifies).drop("acted")
        )

    store = feed.fold(
        feed.rows,
        process_batch,
        login_cutoff=login_cutoff,
        protected=to_name_keys(protected),
    )
    return store.read(LAST_LOGINS)


def stream_daily_logins(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily counts of logins and distinct users for admins and non-admins.

    Duplicate logins count once, and late-arriving logins count toward their event date.
    """
    admins = materialize(
        roles.role_members(load_tables(spark, data_dir, *roles.ROLE_TABLES))
    )
    feed = Feed(
        spark, data_dir, "login_activity", "stream_daily_logins", output_dir, pace
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        dated_df = activity.get_valid_logins(batch_df).withColumn(
            "day", F.col("last_login").cast("date")
        )
        logins = store.first_seen(
            "seen_logins", dated_df, ["identity_key", "last_login"]
        )
        daily_users = store.first_seen(
            "seen_visits", logins.drop("last_login"), ["identity_key"]
        )
        one = F.lit(1)
        increments = union_by_name(
            logins.withColumn("logins", one), daily_users.withColumn("identities", one)
        )
        batch_admins = bloom_prefilter(admins, logins, "identity_key")
        counts = flag_matches(
            increments, batch_admins, "identity_key", "is_admin"
        ).select(F.col("day").alias("login_day"), "is_admin", "logins", "identities")
        store.upsert(DAILY_LOGINS, counts.fillna(0))

    return feed.fold(feed.rows, process_batch).read(DAILY_LOGINS)


def stream_email_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    server: str = policy.SERVER,
    language: str = policy.EXPORT_LANGUAGE,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Scan incoming exports and append one alert per survey and email address to ``alerts``.

    Alerts are deduplicated without a watermark, so Spark's state store retains every alert key.
    """
    feed = Feed(
        spark, data_dir, "survey_exports", "stream_email_alerts", output_dir, pace
    )
    emails = leaks.filter_by_language(feed.rows, language).select(
        "survey_id",
        F.explode(extract_distinct_emails(F.col("content"))).alias("email"),
        "export_id",
        F.pmod(F.hash("export_id"), F.lit(ALERT_BUCKETS)).alias("lane"),
    )
    alert_key = ["survey_id", "email"]
    alerts = emails.dropDuplicates([*alert_key, "lane"]).dropDuplicates(alert_key)
    return feed.append(
        alerts.drop("lane").withColumn("edit_url", edit_url(server)), "alerts"
    )


def stream_recipient_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-campaign totals of the recipients that the server processed and rejected."""
    feed = Feed(
        spark, data_dir, "api_replies", "stream_recipient_warnings", output_dir, pace
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        replies = usable(
            _parse_new_replies(batch_df, store, "recipient_results"),
            "recipient_results",
        )
        reply_counts = replies.select(
            "campaign_key",
            F.lit(1).alias("replies"),
            F.col("received_at").alias("last_reply"),
        )
        entry_counts = invitations.recipient_results(replies).select(
            "campaign_key",
            F.lit(1).alias("entries"),
            F.col("rejected").cast("int").alias("warnings"),
        )
        store.upsert(
            WARNING_TOTALS, union_by_name(reply_counts, entry_counts).fillna(0)
        )

    recipient_replies = feed.rows.filter(
        (F.col("resource") == "recipient_results") & F.col("campaign_key").isNotNull()
    )
    return feed.fold(recipient_replies, process_batch).read(WARNING_TOTALS)
