"""Extract records from parsed API replies and validate that listings are complete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.errors import IncompleteInputError
from stewardry.frames.keyed import (
    latest_per_key,
    lookup,
    flag_matches,
    alias_columns,
    single_row_df,
    only_in,
    union_by_name,
)
from stewardry.functions.logic import any_of, holds
from stewardry.functions.names import identity_key, name_key
from stewardry.sources.replies import is_success, extract_reply_items, usable

CONTENT_RESOURCES = ("surveys", "invitations", "dashboards", "unused_styles")
CONTACT_DETAILS = ("email", "phone_sms", "status", "is_email_verified")

# Maps each API list resource to the jobs that need it to be complete.
JOBS_BY_RESOURCE = {
    "contacts": ("admin_status_report", "least_privilege"),
    "dashboards": ("content_retention",),
    "invitations": ("content_retention",),
    "responses": ("response_bulk_delete",),
    "survey_list": ("email_leak_audit",),
    "surveys": ("content_retention", "response_bulk_delete"),
    "unused_styles": ("content_retention",),
}
_LISTS_PER_SURVEY = ("invitations", "responses")
_UNPAGED_LIST = "survey_list"

# Together with the resource, these columns identify the API call a reply belongs to.
_CALL_PARAMETERS = ("listing_id", "page_num", "survey_id", "campaign_key", "contact_id")


def get_items_with_id(replies: DataFrame, resource: str) -> DataFrame:
    """Return the items of a resource that have a non-null id."""
    return extract_reply_items(replies, resource).filter(F.col("id").isNotNull())


def get_listed_survey_ids(replies: DataFrame) -> DataFrame:
    """Return the distinct ``survey_id`` values in the paginated survey listing."""
    return (
        get_items_with_id(replies, "surveys")
        .select(F.col("id").alias("survey_id"))
        .distinct()
    )


def filter_listed_survey_replies(replies: DataFrame) -> DataFrame:
    """Keep only the replies for surveys that are still listed."""
    survey_replies = replies.filter(F.col("survey_id").isNotNull())
    return only_in(survey_replies, get_listed_survey_ids(replies), "survey_id")


def listed_responses(replies: DataFrame) -> DataFrame:
    """Return ``survey_id``, ``response_id`` and ``last_edit`` for responses to listed surveys."""
    items = get_items_with_id(filter_listed_survey_replies(replies), "responses")
    return items.select("survey_id", F.col("id").alias("response_id"), "last_edit")


def items_of_type(items: DataFrame, item_type: str = "Survey") -> DataFrame:
    """Filter a mixed listing of surveys and folders by item type, ignoring case."""
    return items.filter(F.lower("list_item_type") == item_type.lower())


def extract_listed_content(replies: DataFrame) -> DataFrame:
    """Map listed invitations, dashboards, surveys and unused styles to the content table schema.

    Values implied by server-side filters are filled in, so the same rules apply to both sources.
    """

    def to_content_schema(
        items: DataFrame, kind: str, *columns: Column | str
    ) -> DataFrame:
        return items.select(
            F.col("id").alias("object_id"), F.lit(kind).alias("kind"), *columns
        )

    parent_id = F.col("survey_id").alias("parent_id")
    report_type = F.lit("Dashboard").alias("report_type")
    not_deleted = F.lit(False).alias("deleted")
    unused = F.lit(False).alias("in_use")
    invitations = extract_reply_items(
        filter_listed_survey_replies(replies), "invitations"
    )
    styles = extract_reply_items(replies, "unused_styles")
    return union_by_name(
        to_content_schema(invitations, "invitation", parent_id, "last_sent"),
        to_content_schema(
            extract_reply_items(replies, "dashboards"),
            "report",
            report_type,
            "modified_date",
        ),
        to_content_schema(
            extract_reply_items(replies, "surveys"),
            "survey",
            not_deleted,
            "created_date",
        ),
        to_content_schema(
            styles, "style", unused, "created_date", "is_editable", "name"
        ),
    ).filter(F.col("object_id").isNotNull())


def extract_latest_contacts(replies: DataFrame) -> DataFrame:
    """Return the latest listed ``contact_id`` and contact details for each ``identity_key``."""
    items = get_items_with_id(replies, "contacts")
    contact_id = F.col("id").alias("contact_id")
    order_cols = ["reply_id", "item_pos"]
    contacts = items.select(
        identity_key("id"), contact_id, *CONTACT_DETAILS, *order_cols
    )
    return latest_per_key(contacts, "identity_key", order_cols).drop(*order_cols)


def extract_latest_roles(replies: DataFrame) -> DataFrame:
    """Return the ``role_keys`` from the latest usable roles reply for each ``identity_key``."""
    role_replies = usable(replies, "contact_roles").filter(
        F.col("contact_id").isNotNull()
    )
    role_keys = F.transform(F.array_compact("entries"), lambda role: name_key(role))
    roles = role_replies.select(
        identity_key("contact_id"), "reply_id", role_keys.alias("role_keys")
    )
    return latest_per_key(roles, "identity_key", "reply_id").drop("reply_id")


def summarize_receipts(api_replies: DataFrame, *resources: str) -> DataFrame:
    """Summarize the outcome of sent requests per ``resource`` and ``entity_key``.

    Returns the number of ``attempts``, the latest ``http_status``, and whether any ``succeeded``.
    """
    survey_key = F.when(
        F.col("resource") == "bulk_delete", F.col("survey_id").cast("string")
    )
    return (
        api_replies.filter(F.col("resource").isin(*resources))
        .select(
            "resource",
            survey_key.otherwise(name_key("contact_id")).alias("entity_key"),
            "reply_id",
            "http_status",
        )
        .distinct()
        .groupBy("resource", "entity_key")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", "reply_id").alias("http_status"),
            holds(F.bool_or(is_success())).alias("succeeded"),
        )
    )


def get_unconfirmed_requests(
    outbox: DataFrame, api_replies: DataFrame, *, one_per_entity: bool = False
) -> DataFrame:
    """Return the bulk deletes and role updates that no receipt confirms, with their ``attempts``.

    A receipt identifies a survey or contact, not a request. If an entity has several requests, all
    remain unconfirmed, which is safe because both calls are idempotent. Set ``one_per_entity`` if
    the outbox has at most one request per entity, to skip the count and scan it only once.
    """
    resources = ("bulk_delete", "role_update")
    join_keys = ["entity_key", "resource"]
    planned = outbox.filter(F.col("resource").isin(*resources))
    receipts = summarize_receipts(api_replies, *resources)
    is_pending = ~holds("succeeded")
    attempt_cols = alias_columns(
        attempts=F.coalesce("attempts", F.lit(0)), last_status=F.col("http_status")
    )
    if one_per_entity:
        return (
            planned.join(receipts, join_keys, "left")
            .filter(is_pending)
            .select(*planned.columns, *attempt_cols)
        )
    unconfirmed = (
        planned.groupBy(*join_keys)
        .agg(F.count("*").alias("requests"))
        .join(receipts, join_keys, "left")
        .filter(is_pending | (F.col("requests") > 1))
        .select(*join_keys, *attempt_cols)
    )
    return lookup(planned, unconfirmed, join_keys, "inner")


def get_failed_calls(replies: DataFrame) -> DataFrame:
    """Return the unusable replies, flagged ``recovered`` if the same call also has a usable one."""
    has_params = any_of(F.col(name).isNotNull() for name in _CALL_PARAMETERS)
    call_key = F.when(has_params, F.struct("resource", *_CALL_PARAMETERS))
    calls = replies.withColumn("call", call_key)
    is_failed = F.col("reason").isNotNull()
    return flag_matches(
        calls.filter(is_failed), calls.filter(~is_failed), "call", "recovered"
    ).drop("call")


def get_pagination_progress(replies: DataFrame) -> DataFrame:
    """Return the progress, missing page count and resume page of each paginated listing."""
    page = F.col("page")
    is_fetched = F.col("items").isNotNull()
    paginated = replies.filter(
        F.col("listing_id").isNotNull() & (F.col("page_num") >= 1)
    )
    # The first gap is page 1 or follows a requested page, so emit rows for those pages too.
    requested_page = F.col("page_num").cast("long")
    is_usable_reply = (page == requested_page) & F.col("entries").isNotNull()
    candidate_pages = F.array_distinct(
        F.array(requested_page, requested_page + 1, F.lit(1))
    )
    pages = (
        paginated.withColumn("page", F.explode(candidate_pages))
        .groupBy("resource", "listing_id", "page")
        .agg(
            F.bool_or(page == requested_page).alias("asked"),
            F.max_by(
                F.array_size("entries"), F.when(is_usable_reply, F.col("reply_id"))
            ).alias("items"),
        )
    )
    listings = pages.groupBy("resource", "listing_id").agg(
        F.max(F.when(F.col("asked"), page)).alias("last_page"),
        F.count_if(is_fetched).alias("standing_pages"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("item_count"),
        F.max(F.when(F.col("items") == 0, page)).alias("last_empty_page"),
        F.min(F.when(~is_fetched, page)).alias("first_gap"),
    )
    missing_pages = F.col("last_page") - F.col("standing_pages")
    is_complete = (missing_pages == 0) & F.col("last_empty_page").eqNullSafe(
        F.col("last_page")
    )
    return listings.select(
        "resource",
        "listing_id",
        F.col("last_page").cast("int"),
        missing_pages.alias("missing_pages"),
        "item_count",
        is_complete.alias("complete"),
        F.when(~is_complete, F.col("first_gap")).cast("int").alias("resume_page"),
    )


def get_listing_states(
    replies: DataFrame, resources: Sequence[str] = tuple(JOBS_BY_RESOURCE)
) -> DataFrame:
    """Return the listing ``state`` of each resource: ``complete``, ``broken`` or ``absent``.

    Invitations and responses have a separate listing for each listed ``survey_id``.
    """
    resource = F.col("resource")
    group_keys = ["resource", "survey_id"]

    def explode_resources(per_survey: bool) -> Column:
        names = [
            name for name in resources if (name in _LISTS_PER_SURVEY) == per_survey
        ]
        return F.explode(F.lit(names).cast("array<string>")).alias("resource")

    expected = union_by_name(
        single_row_df(replies.sparkSession).select(explode_resources(per_survey=False)),
        get_listed_survey_ids(replies).select(
            "survey_id", explode_resources(per_survey=True)
        ),
    )
    survey_id = F.when(resource.isin(*_LISTS_PER_SURVEY), F.col("survey_id")).alias(
        "survey_id"
    )
    listings = replies.groupBy("resource", survey_id, "listing_id").agg(
        F.bool_and(F.col("entries").isNotNull()).alias("usable")
    )
    with_progress = lookup(
        listings,
        get_pagination_progress(replies),
        ["resource", "listing_id"],
        probe=False,
    )
    is_complete = F.when(resource == _UNPAGED_LIST, F.col("usable")).otherwise(
        F.col("complete")
    )
    state = F.when(F.count("usable") == 0, "absent").when(
        F.bool_and(is_complete), "complete"
    )
    return (
        union_by_name(expected.withColumn("needed", F.lit(True)), with_progress)
        .groupBy(*group_keys)
        .agg(
            state.otherwise("broken").alias("state"),
            F.bool_or("needed").alias("needed"),
        )
        .filter("needed")
        .drop("needed")
    )


def require_complete_listings(replies: DataFrame, resources: Sequence[str]) -> None:
    """Raise :class:`IncompleteInputError` if any listing in ``resources`` is missing pages.

    This also detects pages and entire listings for which no reply was recorded.
    """
    list_resources = [
        resource for resource in resources if resource in JOBS_BY_RESOURCE
    ]
    pages = replies.filter(F.col("resource").isin(list_resources))
    unrecovered = get_failed_calls(pages).filter(~F.col("recovered"))
    if failed_reply := unrecovered.select("reply_id", "resource", "reason").first():
        raise IncompleteInputError(
            f"no usable reply makes up for this one: {failed_reply.asDict()}"
        )
    if (
        incomplete := get_listing_states(pages, list_resources)
        .filter(F.col("state") != "complete")
        .first()
    ):
        raise IncompleteInputError(
            f"this list must be pulled again: {incomplete.asDict()}"
        )
