"""Reports on the impact of content retention and on content with no active maintainer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.graph import roll_up
from stewardry.frames.keyed import lookup, membership, union_by_name
from stewardry.functions.dates import is_after, is_before
from stewardry.functions.logic import holds, is_live
from stewardry.functions.names import identity_key
from stewardry.operators.activity import get_valid_logins
from stewardry.operators.content import (
    find_expired_content,
    is_custom_style,
    live_surveys,
    filter_by_kind,
)
from stewardry.operators.listings import CONTENT_RESOURCES, extract_listed_content
from stewardry.operators.retention import with_answer_count
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_table, load_tables
from stewardry.storage import materialize

# Access levels that make a user a maintainer of an object.
MAINTAINER_PERMISSIONS = ("edit", "manage")


def survey_purge_impact(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """Summarize the live data attached to each survey that retention would delete.

    ``still_used`` flags surveys that received a response or sent an invitation after the cutoff.
    """
    tables = load_tables(
        spark, data_dir, "content_objects", "responses", "response_answers"
    )
    content = tables["content_objects"]
    live_answers = tables["response_answers"].filter(is_live())
    response_stats = (
        with_answer_count(
            tables["responses"].filter(is_live()), live_answers, "answers"
        )
        .groupBy("survey_id")
        .agg(
            F.count("*").alias("live_responses"),
            F.count_if(is_after("last_edit", cutoff)).alias("recent_responses"),
            F.max("last_edit").alias("newest_edit"),
            F.sum("answers").alias("live_answers"),
        )
    )
    invitation_counts = (
        filter_by_kind(content, "invitation")
        .filter(is_after("last_sent", cutoff))
        .groupBy(F.col("parent_id").alias("survey_id"))
        .agg(F.count("*").alias("recent_invitations"))
    )
    return (
        live_surveys(content)
        .filter(is_before("created_date", cutoff))
        .select("survey_id")
        .join(response_stats, "survey_id", "left")
        .join(invitation_counts, "survey_id", "left")
        .fillna(0)
        .withColumn(
            "still_used", F.col("recent_responses") + F.col("recent_invitations") > 0
        )
    )


def content_plan_drift(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """List content that is expired in either the API pages or the content table, but not both.

    ``only_in`` is ``api`` or ``database``. A large result means one source is stale or incomplete,
    so ``content_retention`` and ``content_purge`` would delete different objects.
    """
    tables = load_tables(spark, data_dir, "api_replies", "content_objects")
    replies = materialize(
        parse_replies(tables["api_replies"], *CONTENT_RESOURCES).drop("body")
    )
    expired = membership(
        ["object_id", "kind"],
        api=find_expired_content(extract_listed_content(replies), cutoff),
        database=find_expired_content(tables["content_objects"], cutoff),
    )
    only_in = F.when(F.col("api"), "api").otherwise("database").alias("only_in")
    return expired.filter(F.col("api") != F.col("database")).select(
        "object_id", "kind", only_in
    )


def styles_freed_by_purge(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """Find old custom styles used only by expired surveys, which a subsequent purge can delete."""
    content = load_table(spark, data_dir, "content_objects")
    is_old = is_before("created_date", cutoff)
    style_usage = (
        live_surveys(content)
        .groupBy("style_id")
        .agg(
            F.count("*").alias("expiring_surveys"),
            F.bool_and(holds(is_old)).alias("all_old"),
        )
        .filter(F.col("all_old"))
    )
    return (
        filter_by_kind(content, "style")
        .filter(is_old & F.col("in_use") & is_custom_style())
        .select(F.col("object_id").alias("style_id"), "name")
        .join(style_usage.drop("all_old"), "style_id")
    )


def empty_folder_sweep(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.CONTENT_CUTOFF
) -> DataFrame:
    """Recursively count live and expiring surveys per folder to identify empty folders.

    ``state`` is ``empty`` (no live surveys), ``emptied`` (retention deletes them all) or ``kept``.
    """
    content = load_table(spark, data_dir, "content_objects")
    count_cols = ["live_surveys", "expiring_surveys"]
    direct_counts = (
        live_surveys(content)
        .groupBy(F.col("parent_id").alias("node"))
        .agg(F.count("*"), F.count_if(is_before("created_date", cutoff)))
        .toDF("node", *count_cols)
    )
    folders = (
        filter_by_kind(content, "folder")
        .select(F.col("object_id").alias("node"), F.col("parent_id").alias("parent"))
        .join(direct_counts, "node", "left")
        .fillna(0, count_cols)
    )
    live, expiring = map(F.col, count_cols)
    state = (
        F.when(live == 0, "empty").when(live == expiring, "emptied").otherwise("kept")
    )
    return roll_up(folders, count_cols).select(
        F.col("node").alias("folder_id"), *count_cols, state.alias("state")
    )


def stranded_content(
    spark: SparkSession, data_dir: str, *, login_cutoff: datetime = policy.LOGIN_CUTOFF
) -> DataFrame:
    """Find live surveys and reports with no active maintainer.

    An object's maintainers are its creator and any user with edit or manage permission. A
    maintainer is active if they have an account and logged in after the cutoff.
    """
    tables = load_tables(
        spark,
        data_dir,
        "content_objects",
        "identity_links",
        "credentials",
        "login_activity",
    )
    objects = filter_by_kind(tables["content_objects"], "survey", "report").filter(
        is_live()
    )
    maintainer_grants = filter_by_kind(tables["identity_links"], "access_entry").filter(
        F.col("detail").isin(*MAINTAINER_PERMISSIONS)
    )
    maintainers = union_by_name(
        objects.select("object_id", identity_key("created_by"), "kind"),
        maintainer_grants.select("object_id", identity_key("identifier")),
    )
    accounts = tables["credentials"].select(
        identity_key("unique_identifier"), F.lit(True).alias("has_account")
    )
    user_activity = (
        union_by_name(accounts, get_valid_logins(tables["login_activity"]))
        .groupBy("identity_key")
        .agg(
            F.max("has_account").alias("has_account"),
            F.max("last_login").alias("last_login"),
        )
    )
    is_active = holds(F.col("has_account") & is_after("last_login", login_cutoff))
    return (
        lookup(maintainers, user_activity, "identity_key")
        .groupBy("object_id")
        .agg(
            F.max("kind").alias("kind"),
            F.count_distinct("identity_key").alias("keepers"),
            F.max("last_login").alias("last_keeper_login"),
            F.bool_or(is_active).alias("looked_after"),
        )
        .filter(F.col("kind").isNotNull() & ~F.col("looked_after"))
        .drop("looked_after")
    )
