"""Reports on recipient lists, validation results and response rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import latest_per_key, lookup, union_by_name
from stewardry.frames.ordered import as_of_join, split_into_batches
from stewardry.functions.logic import holds, is_live
from stewardry.functions.names import normalize_email, identity_key
from stewardry.operators import invitations
from stewardry.operators.content import filter_by_kind
from stewardry.operators.groups import get_group_members
from stewardry.operators.identity import get_account_emails
from stewardry.sources.replies import parse_replies, usable
from stewardry.sources.tables import load_table, load_tables
from stewardry.storage import materialize


def recipient_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = policy.BATCH_SIZE
) -> DataFrame:
    """Split each campaign's raw recipient list into bounded request bodies, preserving order."""
    return invitations.recipient_batches(
        load_table(spark, data_dir, "campaigns"), batch_size
    )


def group_recipient_lists(
    spark: SparkSession, data_dir: str, *, batch_size: int = policy.BATCH_SIZE
) -> DataFrame:
    """Collect the distinct email addresses of each contact group's members into sorted batches."""
    tables = load_tables(
        spark, data_dir, "content_objects", "identity_links", "credentials"
    )
    groups = filter_by_kind(tables["content_objects"], "group").select(
        F.col("object_id").alias("group_id")
    )
    members = materialize(
        get_group_members(tables["identity_links"], groups)
        .select("group_id", "identity_key")
        .distinct()
    )
    account_emails = get_account_emails(tables["credentials"]).dropna().distinct()
    member_emails = lookup(members, account_emails, "identity_key", "inner")
    recipients = materialize(member_emails.select("group_id", "email").distinct())
    return split_into_batches(recipients, "group_id", "email", batch_size).select(
        "group_id",
        "batch_no",
        F.size("batch").alias("recipient_count"),
        F.col("batch").alias("emails"),
    )


def recipient_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's distinct emails against its latest server validation results.

    Every ``submitted`` email is ``accepted``, ``rejected`` or ``unanswered``. ``unexpected``
    counts results for emails that were never submitted.
    """
    tables = load_tables(spark, data_dir, "campaigns", "api_replies")
    campaigns = tables["campaigns"]
    replies = usable(
        parse_replies(tables["api_replies"], "recipient_results"), "recipient_results"
    )
    replies = replies.select("campaign_key", "reply_id", "resource", "entries")
    latest_replies = latest_per_key(replies, "campaign_key", "reply_id")
    recipient_records = union_by_name(
        campaigns.select(
            "campaign_key",
            F.explode("recipients").alias("email"),
            F.lit(True).alias("sent"),
        ),
        invitations.recipient_results(latest_replies).select(
            "campaign_key", "email", "rejected"
        ),
    )
    sent, rejected = F.col("sent"), F.col("rejected")
    counts = (
        recipient_records.groupBy(
            "campaign_key", normalize_email("email").alias("email")
        )
        .agg(
            holds(F.bool_or(sent)).alias("sent"), F.bool_and(rejected).alias("rejected")
        )
        .filter(F.col("email").isNotNull())
        .groupBy("campaign_key")
        .agg(
            F.count_if(sent).alias("submitted"),
            F.count_if(sent & ~rejected).alias("accepted"),
            F.count_if(sent & rejected).alias("rejected"),
            F.count_if(sent & rejected.isNull()).alias("unanswered"),
            F.count_if(~sent).alias("unexpected"),
        )
    )
    reply_flags = latest_replies.select(
        "campaign_key", F.col("entries").isNotNull().alias("has_reply")
    )
    return (
        campaigns.select("campaign_key")
        .join(reply_flags, "campaign_key", "left")
        .join(counts, "campaign_key", "left")
        .fillna(0)
        .fillna(False)
    )


def invitation_response_rate(
    spark: SparkSession, data_dir: str, *, link_hours: int = policy.LINK_LIFETIME_HOURS
) -> DataFrame:
    """Count each sent invitation's recipients who started the survey before the link expired.

    A recipient is ``in_time`` or ``late`` based only on their first response after it was sent.
    """
    tables = load_tables(
        spark, data_dir, "content_objects", "identity_links", "responses"
    )
    sent_invitations = (
        filter_by_kind(tables["content_objects"], "invitation")
        .filter(F.col("last_sent").isNotNull())
        .select("object_id", F.col("parent_id").alias("survey_id"), "last_sent")
    )
    recipients = (
        filter_by_kind(tables["identity_links"], "invitation_recipient")
        .filter(F.col("identifier").isNotNull())
        .select("object_id", identity_key("identifier"))
    )
    responses = (
        tables["responses"]
        .filter(is_live())
        .select("survey_id", identity_key("unique_identifier"), "started")
    )
    invitees = materialize(
        lookup(recipients, sent_invitations, "object_id", "inner").distinct()
    )
    first_responses = as_of_join(
        invitees,
        responses,
        ["survey_id", "identity_key"],
        "last_sent",
        "started",
        forward=True,
    )
    in_time = F.col("started") - F.col("last_sent") < F.lit(timedelta(hours=link_hours))
    counts = first_responses.groupBy("object_id").agg(
        F.count("*").alias("recipients"),
        F.count_if(in_time).alias("in_time"),
        F.count_if(~in_time).alias("late"),
    )
    return (
        sent_invitations.select("object_id")
        .join(counts, "object_id", "left")
        .fillna(0)
        .withColumnRenamed("object_id", "invitation_id")
        .withColumn("response_rate", F.try_divide("in_time", "recipients"))
    )
