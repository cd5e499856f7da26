"""Reports on admin activity, dormant admins and logins."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.ordered import as_of_join
from stewardry.functions.dates import is_after
from stewardry.functions.logic import holds
from stewardry.functions.names import matches_any_name
from stewardry.functions.sketches import build_name_sketch
from stewardry.operators import activity, roles
from stewardry.operators.activity import ACTIVITY_TABLES
from stewardry.operators.roles import ROLE_TABLES
from stewardry.sources.tables import load_tables


def admin_activity_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    credit_style_editors: bool = False,
) -> DataFrame:
    """List the users who created or edited content, or created an account, after the cutoff.

    Where admin roles were granted broadly, this shows who actually uses them. Unless
    ``credit_style_editors`` is set, a style edit is attributed to the style's creator, and edited
    styles without a creator appear as a single row of nulls; see ``audit_attribution_gap``.
    """
    tables = load_tables(spark, data_dir, *ACTIVITY_TABLES)
    return activity.actors_since(
        tables, cutoff, activity.get_audit_rules(credit_style_editors)
    )


def admin_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations and edits per user and kind, with the first and last action times."""
    actions = activity.actions(
        load_tables(spark, data_dir, *ACTIVITY_TABLES), activity.ALL_ACTIVITY_RULES
    )
    return actions.groupBy("identity_key", "kind").agg(
        F.count_if(F.col("action") == "create").alias("creations"),
        F.count_if(F.col("action") == "modify").alias("edits"),
        F.min("acted_at").alias("first_action"),
        F.max("acted_at").alias("last_action"),
    )


def audit_attribution_gap(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.ACTIVITY_CUTOFF
) -> DataFrame:
    """Find users the activity audit misclassifies by attributing style edits to the creator.

    ``wrongly_credited`` users avoid demotion despite having no activity; ``missed`` users would be
    demoted despite having edited a style.
    """
    rules = (*activity.DATED_ACTIVITY_RULES, activity.EDITED_STYLE_CREATOR_RULE)
    actions = activity.actions(
        load_tables(spark, data_dir, *ACTIVITY_TABLES), rules, cutoff
    )
    is_creator_attribution = (
        F.col("action") == activity.EDITED_STYLE_CREATOR_RULE.action
    )
    is_editor_attribution = (F.col("kind") == "style") & (F.col("action") == "modify")
    only_creator = F.bool_and(is_creator_attribution)
    only_editor = F.bool_and(is_editor_attribution)
    verdict = F.when(only_creator, "wrongly_credited").when(only_editor, "missed")
    return (
        actions.filter(F.col("user_name").isNotNull())
        .groupBy("identity_key")
        .agg(verdict.alias("verdict"), F.count("*").alias("style_edits"))
        .filter(F.col("verdict").isNotNull())
    )


def dormant_admins(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    login_cutoff: datetime = policy.LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the unprotected admins who have no admin activity after the cutoff.

    ``still_logs_in`` distinguishes users who need a narrower role from users who have left.
    """
    tables = load_tables(
        spark, data_dir, *ROLE_TABLES, *ACTIVITY_TABLES, "login_activity"
    )
    admins = (
        roles.get_assigned_roles(tables)
        .filter(roles.is_admin_role() & ~matches_any_name("identity_key", protected))
        .groupBy("identity_key")
        .agg(F.size(F.collect_set("role_key")).alias("admin_roles"))
    )
    last_actions = (
        activity.actions(tables, activity.DATED_ACTIVITY_RULES)
        .groupBy("identity_key")
        .agg(F.max("acted_at").alias("last_action"))
    )
    return (
        admins.join(last_actions, "identity_key", "left")
        .filter(~holds(is_after("last_action", cutoff)))
        .join(activity.last_logins(tables["login_activity"]), "identity_key", "left")
        .withColumn("still_logs_in", holds(is_after("last_login", login_cutoff)))
    )


def action_login_trace(
    spark: SparkSession, data_dir: str, *, session_hours: int = 24
) -> DataFrame:
    """As-of join each content creation and edit to the user's latest login at or before it.

    An action is ``unexplained`` if there is no login in the preceding ``session_hours``, which
    suggests a shared token or a gap in the login feed.
    """
    tables = load_tables(spark, data_dir, "content_objects", "login_activity")
    actions = (
        activity.actions(tables, activity.CONTENT_ACTIVITY_RULES)
        .filter(F.col("acted_at").isNotNull())
        .select("object_id", "action", "identity_key", "acted_at")
    )
    logins = activity.get_valid_logins(tables["login_activity"]).toDF(
        "identity_key", "prior_login"
    )
    session_duration = F.lit(timedelta(hours=session_hours))
    is_within_session = holds(
        F.col("acted_at") - F.col("prior_login") <= session_duration
    )
    actions_with_login = as_of_join(
        actions, logins, "identity_key", "acted_at", "prior_login"
    )
    return actions_with_login.withColumn("unexplained", ~is_within_session)


def approx_active_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day counts of active admins and non-admins for each day with logins.

    Users are pre-aggregated into daily HLL sketches, so only sketches are exploded over the window.
    """
    tables = load_tables(spark, data_dir, "login_activity", *ROLE_TABLES)
    logins = roles.classify_admins(
        activity.get_valid_logins(tables["login_activity"]), tables
    )
    daily_sketches = logins.groupBy(
        F.col("last_login").cast("date").alias("day"), "is_admin"
    ).agg(
        F.count("*").alias("rows"),
        build_name_sketch(F.col("identity_key")).alias("people"),
    )
    day = F.col("day")
    return (
        daily_sketches.withColumn(
            "login_day", F.explode(F.sequence(day, F.date_add(day, 29)))
        )
        .groupBy("login_day", "is_admin")
        .agg(
            F.sum(F.when(day == F.col("login_day"), F.col("rows"))).alias("login_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("active_30d"),
        )
        .filter(F.col("login_rows").isNotNull())
    )
