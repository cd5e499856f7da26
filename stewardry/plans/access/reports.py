"""Reports on user access levels and on discrepancies between role sources and access rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import membership
from stewardry.functions.dates import is_after
from stewardry.functions.logic import explode_named_values, holds
from stewardry.functions.names import identity_key
from stewardry.operators import activity, listings, roles
from stewardry.operators.activity import ACTIVITY_TABLES
from stewardry.operators.roles import REBUILD_TABLES, ROLE_TABLES
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_tables


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account with its roles, derived access level and last login.

    ``access_level`` is ``admin``, ``respondent``, ``other`` or ``none``, in order of precedence.
    """
    tables = load_tables(spark, data_dir, "credentials", *ROLE_TABLES, "login_activity")
    return (
        activity.get_accounts(tables["credentials"])
        .join(roles.get_current_access_levels(tables), "identity_key", "left")
        .join(activity.last_logins(tables["login_activity"]), "identity_key", "left")
        .select(
            "identity_key",
            F.coalesce("role_names", F.array()).alias("role_names"),
            F.coalesce("access_level", F.lit("none")).alias("access_level"),
            "last_login",
        )
    )


def role_change_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    case_sensitive: bool = False,
) -> DataFrame:
    """List the admins and respondents before and after a role rebuild, and the protected names.

    The cohorts show the access level that the rules would assign. ``role_reassignment`` also lets
    existing admins keep their roles, so not every demotion shown here is applied.
    """
    return roles.build_role_cohorts(
        load_tables(spark, data_dir, *REBUILD_TABLES),
        login_cutoff,
        protected,
        case_sensitive,
    )


def role_collation_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """Find accounts that a role rebuild would treat differently with case-sensitive name matching.

    Each row has the account's ``role_change_preview`` cohorts under case-insensitive (``folded``)
    and case-sensitive (``cased``) matching. An empty result means that ``case_sensitive`` does not
    affect any account's access.
    """
    return roles.find_collation_mismatches(
        load_tables(spark, data_dir, *REBUILD_TABLES), login_cutoff, protected
    )


def role_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact roles that appear only in the API or only in the database copy.

    Contacts whose roles the API never reported are not compared.
    """
    tables = load_tables(spark, data_dir, "api_replies", *ROLE_TABLES)
    api_roles = listings.extract_latest_roles(
        parse_replies(tables["api_replies"], "contact_roles")
    )
    db_roles = (
        roles.get_assigned_roles(tables)
        .groupBy("identity_key")
        .agg(F.collect_set("role_key").alias("stored"))
    )
    api_keys = F.col("role_keys")
    db_keys = F.coalesce("stored", F.array())
    diffs_by_source = {
        "api": F.array_except(api_keys, db_keys),
        "database": F.array_except(db_keys, api_keys),
    }
    return (
        api_roles.join(db_roles, "identity_key", "left")
        .select(
            "identity_key",
            explode_named_values(diffs_by_source).alias("only_in", "surplus"),
        )
        .select("identity_key", F.explode("surplus").alias("role_key"), "only_in")
        .withColumn("is_admin_role", roles.is_admin_role())
    )


def demotion_policy_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """Find accounts for which ``least_privilege`` and ``role_reassignment`` conflict.

    ``active_only`` accounts have recent admin activity but would not qualify as admins in a
    rebuild. ``qualified_only`` accounts would qualify, but are demoted for lack of recent activity.
    """
    tables = load_tables(spark, data_dir, *ACTIVITY_TABLES, "login_activity")
    user_flags = membership(
        "identity_key",
        has_account=tables["credentials"].select(identity_key("unique_identifier")),
        active=activity.actions(tables, activity.AUDIT_ACTIVITY_RULES, cutoff),
        ever_acted=activity.actions(tables, activity.ALL_ACTIVITY_RULES),
    )
    is_active = F.col("active")
    qualifies = F.col("ever_acted") & holds(is_after("last_login", login_cutoff))
    conflict = F.when(is_active, "active_only").otherwise("qualified_only")
    return (
        roles.demotable_contacts(user_flags.filter(F.col("has_account")), protected)
        .join(activity.last_logins(tables["login_activity"]), "identity_key", "left")
        .filter(is_active != qualifies)
        .select("identity_key", conflict.alias("conflict"), "last_login")
    )
