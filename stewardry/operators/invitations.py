"""Build invitation campaign requests and parse the server's recipient validation results."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import alias_columns
from stewardry.frames.ordered import validate_batch_size
from stewardry.functions.dates import format_api_timestamp
from stewardry.functions.json_text import compact_json, json_object
from stewardry.operators import requests
from stewardry.sources.replies import extract_reply_items

CHANNEL = "Email"

# Defaults for options left unset in a campaign upload.
CAMPAIGN_DEFAULTS = {
    "created_by": "",
    "allow_opt_out": True,
    "allow_auto_login": True,
    "invitation_link_expiration_in_hours": policy.LINK_LIFETIME_HOURS,
    "company_profile_id": 1000,
}


def build_recipients_body(addresses: Column) -> Column:
    """Build the request body that adds ``addresses`` to an invitation, preserving their order."""

    def build_recipient(address: Column) -> Column:
        return F.struct(alias_columns(value=address, type=F.lit(CHANNEL)))

    return F.coalesce(
        compact_json(F.transform(addresses, build_recipient)), F.lit("[]")
    )


def recipient_batches(campaigns: DataFrame, batch_size: int) -> DataFrame:
    """Split each campaign's recipients into request bodies of at most ``batch_size`` addresses.

    The addresses and their order are preserved.
    """
    validate_batch_size(batch_size)
    recipients = F.col("recipients")
    last_index = F.array_size(recipients) - 1

    def build_batch(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array for every batch.
        indices = F.sequence(
            start, start + F.least(last_index - start, F.lit(batch_size - 1))
        )
        return F.transform(indices, lambda index: recipients[index])

    batches = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(batch_size)), build_batch
    )
    return (
        campaigns.filter(last_index >= 0)
        .select("campaign_key", F.posexplode(batches).alias("index", "batch"))
        .select(
            "campaign_key",
            (F.col("index") + 1).alias("batch_no"),
            F.size("batch").alias("recipient_count"),
            build_recipients_body(F.col("batch")).alias("body"),
        )
    )


def campaign_requests(campaigns: DataFrame, send_at: datetime) -> DataFrame:
    """Build four requests per campaign, by ``step``: create, set message, add recipients, send."""
    channel = F.lit(CHANNEL)
    settings = json_object(
        name=F.col("name"),
        invitation_type=channel,
        created_by=F.col("created_by"),
        status=F.lit(""),
        allow_opt_out=F.col("allow_opt_out"),
        allow_auto_login=F.col("allow_auto_login"),
        invitation_link_expiration_in_hours=F.col(
            "invitation_link_expiration_in_hours"
        ),
        company_profile_id=F.col("company_profile_id"),
        message_source_invitation_id=F.col("message_source_invitation_id"),
    )
    message = json_object(
        **{
            field: F.col("message")[field]
            for field in ("from_email", "from_name", "subject", "body")
        },
        invitation_type=channel,
    )
    schedule = json_object(scheduled_date=F.lit(format_api_timestamp(send_at)))

    def build_api_call(step: int, method: str, route: str, body: Column) -> Column:
        path = requests.build_path(route)
        return F.struct(
            alias_columns(step=F.lit(step), method=F.lit(method), path=path, body=body)
        )

    api_calls = F.array(
        build_api_call(1, "POST", requests.INVITATIONS, settings),
        build_api_call(2, "PUT", requests.INVITATION_MESSAGE, message),
        build_api_call(
            3,
            "POST",
            requests.INVITATION_RECIPIENTS,
            build_recipients_body(F.col("recipients")),
        ),
        build_api_call(4, "POST", requests.INVITATION_SCHEDULE, schedule),
    )
    return campaigns.fillna(CAMPAIGN_DEFAULTS).select(
        "campaign_key", F.inline(api_calls)
    )


def plan_invitation_requests(api_calls: DataFrame) -> requests.RequestPlan:
    """Build the outbox plan for :func:`campaign_requests`.

    Later runs never resend or cancel a campaign.
    """
    call_columns = map(F.col, ("campaign_key", "method", "path", "body"))
    request_columns = requests.build_request(
        "invitation", *call_columns, step=F.col("step"), once_per_entity=True
    )
    return requests.RequestPlan(
        api_calls.select(request_columns), supersedes=F.lit(False)
    )


def recipient_results(replies: DataFrame) -> DataFrame:
    """Parse validation results. A recipient is ``rejected`` unless its status is exactly Valid."""
    entries = extract_reply_items(replies, "recipient_results").withColumnRenamed(
        "item_pos", "entry_pos"
    )
    return entries.withColumn("rejected", ~F.col("status").eqNullSafe("Valid"))


def get_email_validation_results(replies: DataFrame) -> DataFrame:
    """Return deduplicated validation results for non-null emails, with ``received_at``."""
    results = recipient_results(replies).filter(F.col("email").isNotNull())
    return results.select(
        "reply_id", "entry_pos", "email", "rejected", "received_at"
    ).distinct()


def invalid_recipients(results: DataFrame) -> DataFrame:
    """Return one warning per rejected entry of :func:`recipient_results`, even if re-ingested."""
    warning = F.format_string(
        "Warning: %s was not valid.", F.coalesce("email", F.lit(""))
    )
    return (
        results.filter(F.col("rejected"))
        .select("reply_id", "entry_pos", "campaign_key", "email", "status")
        .distinct()
        .withColumn("warning", warning)
    )
