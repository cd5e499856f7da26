"""Individual steps of the access jobs, for inspection. Only ``write_id_lists`` writes output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stewardry import policy
from stewardry.operators import activity, groups, listings, roles
from stewardry.operators.activity import ACTIVITY_TABLES
from stewardry.operators.roles import REBUILD_TABLES, ROLE_TABLES
from stewardry.plans.access.lists import export_name_lists
from stewardry.plans.run import Run
from stewardry.sinks import files
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_table, load_tables


def role_members(
    spark: SparkSession,
    data_dir: str,
    *,
    role_names: Sequence[str] = policy.ADMIN_ROLES,
) -> DataFrame:
    """List the users assigned any of ``role_names``, which defaults to the admin roles."""
    return roles.role_members(load_tables(spark, data_dir, *ROLE_TABLES), role_names)


def respondents_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have a respondent role and no admin role."""
    return roles.respondents_only(load_tables(spark, data_dir, *ROLE_TABLES))


def classify_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account with an ``is_admin`` flag derived from the role tables."""
    tables = load_tables(spark, data_dir, "credentials", *ROLE_TABLES)
    return roles.classify_admins(activity.get_accounts(tables["credentials"]), tables)


def recent_contacts_by_status(
    spark: SparkSession, data_dir: str, *, login_cutoff: datetime = policy.LOGIN_CUTOFF
) -> DataFrame:
    """List recent account logins with ``is_admin`` derived from the role tables, not the API."""
    tables = load_tables(spark, data_dir, "credentials", "login_activity", *ROLE_TABLES)
    classified_users = roles.classify_admins(
        activity.get_accounts(tables["credentials"]), tables
    )
    return roles.recent_contacts_by_status(
        classified_users, tables["login_activity"], login_cutoff
    )


def write_id_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.LOGIN_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the names in ``recent_contacts_by_status`` as two text lists; return their contents."""
    recent_logins = recent_contacts_by_status(
        spark, data_dir, login_cutoff=login_cutoff
    )
    with Run(spark, "write_id_lists", output_dir) as run:
        export_name_lists(run, recent_logins)
    return files.read_id_lists(spark, run.folder("lists"))


def demotable_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the API's contacts, excluding those whose name is null, empty or protected."""
    replies = parse_replies(load_table(spark, data_dir, "api_replies"), "contacts")
    return roles.demotable_contacts(
        listings.extract_latest_contacts(replies), protected
    )


def inactive_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the unprotected accounts to which the audit attributes no activity after the cutoff."""
    tables = load_tables(spark, data_dir, *ACTIVITY_TABLES)
    actors = activity.actors_since(tables, cutoff)
    return roles.inactive_contacts(
        activity.get_accounts(tables["credentials"]), actors, protected
    )


def protected_identities(
    spark: SparkSession,
    data_dir: str,
    *,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the users whose roles a rebuild never revokes: protected names and current admins."""
    tables = load_tables(spark, data_dir, *ROLE_TABLES)
    return roles.protected_identities(tables, protected, keep_existing_admins=True)


def qualified_admins(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the users who qualify as admins in a rebuild."""
    tables = load_tables(spark, data_dir, *ACTIVITY_TABLES, "login_activity")
    return roles.qualified_admins(
        roles.get_target_access_levels(tables, login_cutoff, protected)
    )


def remaining_respondents(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the accounts that become respondents in a rebuild."""
    tables = load_tables(spark, data_dir, *ACTIVITY_TABLES, "login_activity")
    return roles.remaining_respondents(
        roles.get_target_access_levels(tables, login_cutoff, protected)
    )


def role_grants(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
) -> DataFrame:
    """List the role assignments that a rebuild grants: four per admin, two per respondent."""
    return roles.build_target_grants(
        load_tables(spark, data_dir, *REBUILD_TABLES), login_cutoff, protected
    )


def rebuild_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    keep_existing_admins: bool = True,
) -> DataFrame:
    """Return the full role table that a rebuild would publish."""
    tables = load_tables(spark, data_dir, *REBUILD_TABLES)
    rebuilt_roles = roles.reassign_roles(
        tables, login_cutoff, protected, keep_existing_admins
    )
    return roles.to_role_rewrite(rebuilt_roles).tables["identity_roles"]


def group_from_role(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = policy.GROUP_ROLE,
    group_name: str = policy.GROUP_NAME,
) -> DataFrame:
    """List the candidate members of a role-based group, ignoring server rejections."""
    tables = load_tables(spark, data_dir, *ROLE_TABLES)
    return groups.group_from_role(tables, role, group_name).drop("accepted")
