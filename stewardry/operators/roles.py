"""Current role assignments, target role assignments, and the changes between them.

User DataFrames have an ``identity_key``, plus a ``user_name`` if the name may be written back.
"""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.errors import UnknownRoleError
from stewardry.frames.keyed import (
    lookup,
    flag_matches,
    anti_join,
    single_row_df,
    union_by_name,
)
from stewardry.frames.skew import is_broadcastable
from stewardry.functions.logic import explode_labels
from stewardry.functions.names import (
    identity_key,
    matches_any_name,
    to_name_keys,
    name_key,
)
from stewardry.operators import requests
from stewardry.operators.activity import (
    ALL_ACTIVITY_RULES,
    ACTIVITY_TABLES,
    actions,
    people,
    recent_logins,
)
from stewardry.operators.rewrites import Rewrite
from stewardry.schemas import TableSet
from stewardry.storage import materialize

ROLE_TABLES = ("identity_roles", "app_roles")
REBUILD_TABLES = (*ROLE_TABLES, *ACTIVITY_TABLES, "login_activity")


def get_roles_with_keys(app_roles: DataFrame) -> DataFrame:
    """Return ``role_id``, ``role_name`` and the normalized ``role_key`` used to match names."""
    return app_roles.select(
        "role_id", "role_name", name_key("role_name").alias("role_key")
    )


def require_roles(app_roles: DataFrame, role_names: Sequence[str]) -> None:
    """Raise :class:`UnknownRoleError` if any of ``role_names`` is missing from ``app_roles``."""
    matching_roles = get_roles_with_keys(app_roles).filter(
        matches_any_name("role_key", role_names)
    )
    found_keys = matching_roles.agg(F.collect_set("role_key")).first()[0]
    if missing := sorted(set(to_name_keys(role_names)) - set(found_keys)):
        raise UnknownRoleError(f"app_roles has no role named {', '.join(missing)}")


def is_admin_role() -> Column:
    """Return a predicate that is true when ``role_key`` is an admin role."""
    return matches_any_name("role_key", policy.ADMIN_ROLES)


def get_assigned_roles(tables: TableSet, case_sensitive: bool = False) -> DataFrame:
    """Return assignments of known roles to named users, with ``identity_key`` and ``role_key``."""
    assignments = tables["identity_roles"].filter(
        F.col("unique_identifier").isNotNull()
    )
    key = identity_key("unique_identifier", case_sensitive)
    keyed_assignments = assignments.select("unique_identifier", key, "role_id")
    return lookup(
        keyed_assignments, get_roles_with_keys(tables["app_roles"]), "role_id", "inner"
    )


def role_members(
    tables: TableSet, role_names: Sequence[str] = policy.ADMIN_ROLES
) -> DataFrame:
    """Return the users assigned any of ``role_names``, which defaults to the admin roles."""
    return people(
        get_assigned_roles(tables).filter(matches_any_name("role_key", role_names)),
        "unique_identifier",
    )


def get_current_access_levels(
    tables: TableSet, case_sensitive: bool = False
) -> DataFrame:
    """Return the sorted ``role_names`` and derived ``access_level`` of each user with a role."""
    access_level = (
        F.when(F.bool_or(is_admin_role()), "admin")
        .when(
            F.bool_or(matches_any_name("role_key", policy.RESPONDENT_ROLES)),
            "respondent",
        )
        .otherwise("other")
    )
    role_names = F.sort_array(F.collect_set("role_name"))
    return (
        get_assigned_roles(tables, case_sensitive)
        .groupBy("identity_key")
        .agg(role_names.alias("role_names"), access_level.alias("access_level"))
    )


def respondents_only(tables: TableSet) -> DataFrame:
    """Return the users who have a respondent role and no admin role."""
    access_levels = get_current_access_levels(tables)
    return access_levels.filter(F.col("access_level") == "respondent").select(
        "identity_key"
    )


def classify_admins(df: DataFrame, tables: TableSet) -> DataFrame:
    """Add an ``is_admin`` flag that is true when the row's ``identity_key`` has an admin role."""
    admins = (
        get_assigned_roles(tables)
        .filter(is_admin_role())
        .select("identity_key")
        .distinct()
    )
    if not is_broadcastable(df):
        # With size statistics for the admins, Spark can usually broadcast them and not shuffle df.
        admins = materialize(admins)
    return flag_matches(df, admins, "identity_key", "is_admin")


def recent_contacts_by_status(
    classified_users: DataFrame, logins: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the logins of ``classified_users`` after the cutoff, with their ``is_admin`` flag."""
    keyed_logins = recent_logins(logins, cutoff).select(
        "*", identity_key("unique_identifier")
    )
    joined = lookup(
        keyed_logins,
        classified_users.select("identity_key", "is_admin"),
        "identity_key",
        "inner",
    )
    return joined.select("unique_identifier", "last_login", "is_admin")


def get_user_admin_flags(logins: DataFrame) -> DataFrame:
    """Return one ``user_name`` and ``is_admin`` per user in :func:`recent_contacts_by_status`."""
    return (
        logins.groupBy(identity_key("unique_identifier"), "is_admin")
        .agg(F.min("unique_identifier").alias("user_name"))
        .select("user_name", "is_admin")
    )


def demotable_contacts(contacts: DataFrame, protected: Sequence[str]) -> DataFrame:
    """Filter out contacts whose name is null, empty or protected."""
    return contacts.filter(
        (F.col("identity_key") != "") & ~matches_any_name("identity_key", protected)
    )


def inactive_contacts(
    contacts: DataFrame, active_users: DataFrame, protected: Sequence[str]
) -> DataFrame:
    """Return the demotable contacts that are not in ``active_users``, regardless of their roles."""
    return demotable_contacts(contacts, protected).join(
        active_users, "identity_key", "left_anti"
    )


def build_role_updates(contacts: DataFrame, role_names: Sequence[str]) -> DataFrame:
    """Add the request ``path`` and ``body`` that replace a contact's roles with ``role_names``."""
    body = json.dumps(list(role_names), separators=(",", ":"), ensure_ascii=False)
    return contacts.withColumns(
        {"path": requests.build_path(requests.CONTACT_ROLES), "body": F.lit(body)}
    )


def plan_role_updates(updates: DataFrame) -> requests.RequestPlan:
    """Build the outbox request plan from the output of :func:`build_role_updates`."""
    request_args = F.col("identity_key"), "PUT", F.col("path"), F.col("body")
    requests_df = updates.select(requests.build_request("role_update", *request_args))
    return requests.RequestPlan(
        requests_df, supersedes=requests.targets_resources("role_update")
    )


def _role_keys(role_names: Sequence[str]) -> Column:
    return F.lit(to_name_keys(role_names)).cast("array<string>")


def _build_grants(
    grantees: DataFrame, app_roles: DataFrame, role_keys: Column
) -> DataFrame:
    requested_roles = grantees.select(
        "user_name", F.explode(role_keys).alias("role_key")
    )
    grants = lookup(
        requested_roles, get_roles_with_keys(app_roles), "role_key", "inner"
    )
    return grants.select(F.col("user_name").alias("unique_identifier"), "role_id")


def role_grants(
    grantees: DataFrame, app_roles: DataFrame, role_names: Sequence[str]
) -> DataFrame:
    """Build the assignments that grant every role in ``role_names`` to each grantee."""
    return _build_grants(grantees, app_roles, _role_keys(role_names))


def replace_roles(
    tables: TableSet, users: DataFrame, role_names: Sequence[str]
) -> DataFrame:
    """Return ``identity_roles`` with all roles of ``users`` replaced by ``role_names``."""
    assignments = tables["identity_roles"].select(
        "*", identity_key("unique_identifier")
    )
    unchanged = anti_join(assignments, users, "identity_key").drop("identity_key")
    return union_by_name(unchanged, role_grants(users, tables["app_roles"], role_names))


def get_target_access_levels(
    tables: TableSet,
    login_cutoff: datetime,
    protected: Sequence[str],
    case_sensitive: bool = False,
) -> DataFrame:
    """Return the users a rebuild assigns roles to, and whether each ``qualifies`` as an admin.

    A user qualifies with admin activity at any time and a login after the cutoff, even without
    an account. All other accounts become respondents. Protected names are excluded.
    """

    def tag_source(df: DataFrame, name_col: str, source: str) -> DataFrame:
        return df.select(
            F.col(name_col).alias("user_name"), F.lit(source).alias("source")
        )

    def has_source(source: str) -> Column:
        return F.bool_or(F.col("source") == source)

    logins = recent_logins(tables["login_activity"], login_cutoff)
    user_sources = union_by_name(
        tag_source(tables["credentials"], "unique_identifier", "account"),
        tag_source(actions(tables, ALL_ACTIVITY_RULES), "user_name", "work"),
        tag_source(logins, "unique_identifier", "login"),
    )
    account_name = F.min(F.when(F.col("source") == "account", F.col("user_name")))
    is_protected = F.col("identity_key").isin(to_name_keys(protected, case_sensitive))
    return (
        user_sources.filter(F.col("user_name").isNotNull())
        .groupBy(identity_key("user_name", case_sensitive))
        .agg(
            F.coalesce(account_name, F.min("user_name")).alias("user_name"),
            has_source("account").alias("has_account"),
            (has_source("work") & has_source("login")).alias("qualifies"),
        )
        .filter((F.col("qualifies") | F.col("has_account")) & ~is_protected)
        .drop("has_account")
    )


def qualified_admins(targets: DataFrame) -> DataFrame:
    """Filter the output of :func:`get_target_access_levels` to users who become admins."""
    return targets.filter(F.col("qualifies")).drop("qualifies")


def remaining_respondents(targets: DataFrame) -> DataFrame:
    """Filter the output of :func:`get_target_access_levels` to users who become respondents."""
    return targets.filter(~F.col("qualifies")).drop("qualifies")


def build_target_grants(
    tables: TableSet,
    login_cutoff: datetime,
    protected: Sequence[str],
    case_sensitive: bool = False,
) -> DataFrame:
    """Build the assignments that a rebuild grants, after validating that the roles exist."""
    app_roles = tables["app_roles"]
    targets = get_target_access_levels(tables, login_cutoff, protected, case_sensitive)
    require_roles(app_roles, policy.REBUILD_ROLES)
    admin_keys = _role_keys(policy.GRANTED_ADMIN_ROLES)
    respondent_keys = _role_keys(policy.RESPONDENT_ROLES)
    return _build_grants(
        targets,
        app_roles,
        F.when(F.col("qualifies"), admin_keys).otherwise(respondent_keys),
    )


def protected_identities(
    tables: TableSet,
    protected: Sequence[str],
    keep_existing_admins: bool,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return the identity keys of users whose roles a rebuild never revokes."""
    spark = tables["identity_roles"].sparkSession
    keys = F.lit(to_name_keys(protected, case_sensitive)).cast("array<string>")
    explicitly_protected = single_row_df(spark).select(
        F.explode(keys).alias("identity_key")
    )
    if not keep_existing_admins:
        return explicitly_protected
    admins = (
        get_assigned_roles(tables, case_sensitive)
        .filter(is_admin_role())
        .select("identity_key")
    )
    return union_by_name(explicitly_protected, admins).distinct()


def build_role_cohorts(
    tables: TableSet,
    login_cutoff: datetime,
    protected: Sequence[str],
    case_sensitive: bool = False,
) -> DataFrame:
    """Return ``cohort`` and ``identity_key`` for the five cohorts that preview a rebuild."""
    level = F.col("access_level")
    qualifies = F.col("qualifies")
    before_conditions = {
        "admin_before": level == "admin",
        "respondent_before": level == "respondent",
    }
    after_conditions = {"admin_after": qualifies, "respondent_after": ~qualifies}
    explicitly_protected = protected_identities(
        tables, protected, False, case_sensitive
    )
    cohorts = [
        (
            get_current_access_levels(tables, case_sensitive),
            explode_labels(before_conditions),
        ),
        (explicitly_protected, F.lit("protected")),
        (
            get_target_access_levels(tables, login_cutoff, protected, case_sensitive),
            explode_labels(after_conditions),
        ),
    ]
    return union_by_name(
        *[df.select(cohort.alias("cohort"), "identity_key") for df, cohort in cohorts]
    )


def find_collation_mismatches(
    tables: TableSet, login_cutoff: datetime, protected: Sequence[str]
) -> DataFrame:
    """Find accounts whose :func:`build_role_cohorts` result depends on name case sensitivity."""

    def summarize_cohorts(prefix: str, case_sensitive: bool) -> DataFrame:
        cohort = F.col("cohort")
        is_before = F.col("cohort").endswith("_before")
        before = F.coalesce(F.max(F.when(is_before, cohort)), F.lit("none"))
        after = F.max(F.when(~is_before, cohort))
        return (
            build_role_cohorts(tables, login_cutoff, protected, case_sensitive)
            .groupBy("identity_key")
            .agg(before.alias(f"{prefix}_before"), after.alias(f"{prefix}_after"))
        )

    accounts = tables["credentials"].select(
        identity_key("unique_identifier", case_sensitive=True)
    )
    case_sensitive_cohorts = summarize_cohorts("cased", True).join(
        accounts.distinct(), "identity_key"
    )
    comparison = (
        case_sensitive_cohorts.withColumnRenamed("identity_key", "user_name")
        .select("*", identity_key("user_name"))
        .join(summarize_cohorts("folded", False), "identity_key")
    )
    return comparison.filter(
        "folded_before != cased_before OR folded_after != cased_after"
    ).select(
        "user_name", "folded_before", "cased_before", "folded_after", "cased_after"
    )


def compare_roles(
    identity_roles: DataFrame, grants: DataFrame, case_sensitive: bool = False
) -> DataFrame:
    """Return one row per ``identity_key`` and role, with ``held`` and ``granted`` flags.

    An existing assignment keeps the name spelling and other columns of one of its stored rows.
    """
    other_cols = [name for name in identity_roles.columns if name != "role_id"]
    is_grant = F.col("_is_grant")
    combined = union_by_name(
        identity_roles.withColumn("_is_grant", F.lit(False)),
        grants.withColumn("_is_grant", F.lit(True)),
    )
    assignments = combined.groupBy(
        identity_key("unique_identifier", case_sensitive), "role_id"
    ).agg(
        F.min(F.struct(is_grant, *other_cols)).alias("_row"),
        F.bool_or(~is_grant).alias("held"),
        F.bool_or(is_grant).alias("granted"),
    )
    return assignments.select("*", "_row.*").select(
        *identity_roles.columns, "identity_key", "held", "granted"
    )


def rebuild_roles(
    identity_roles: DataFrame,
    protected_users: DataFrame,
    grants: DataFrame,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return the rebuilt, deduplicated role table with ``identity_key`` and ``is_new`` added.

    It contains the grants, the assignments of protected users and the rows with a null user name.
    """
    assignments = compare_roles(identity_roles, grants, case_sensitive)
    assignments = flag_matches(
        assignments, protected_users, "identity_key", "protected", probe=False
    )
    is_retained = F.col("granted") | F.col("protected") | F.col("identity_key").isNull()
    is_new = (~F.col("held")).alias("is_new")
    return assignments.filter(is_retained).select(
        *identity_roles.columns, "identity_key", is_new
    )


def reassign_roles(
    tables: TableSet,
    login_cutoff: datetime,
    protected: Sequence[str],
    keep_existing_admins: bool,
    case_sensitive: bool = False,
) -> DataFrame:
    """Run :func:`rebuild_roles` with the grants and protected users derived from ``tables``."""
    return rebuild_roles(
        tables["identity_roles"],
        protected_identities(tables, protected, keep_existing_admins, case_sensitive),
        build_target_grants(tables, login_cutoff, protected, case_sensitive),
        case_sensitive,
    )


def to_role_rewrite(rebuilt_roles: DataFrame) -> Rewrite:
    """Split the output of :func:`rebuild_roles` into a summary and the table to publish."""
    summary = rebuilt_roles.select("identity_key", "role_id", "is_new")
    return Rewrite(
        summary, {"identity_roles": rebuilt_roles.drop("identity_key", "is_new")}
    )


def compute_role_changes(
    identity_roles: DataFrame, grants: DataFrame, protected: Sequence[str]
) -> DataFrame:
    """Compute the ``grant`` and ``revoke`` changes that sync unprotected users to ``grants``."""
    is_modifiable = F.col("identity_key").isNotNull() & ~matches_any_name(
        "identity_key", protected
    )
    change = F.when(F.col("granted"), "grant").otherwise("revoke").alias("change")
    return (
        compare_roles(identity_roles, grants)
        .filter(is_modifiable & (F.col("held") != F.col("granted")))
        .select("identity_key", "role_id", change, "unique_identifier")
    )


def apply_role_changes(identity_roles: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_role_changes` to the role table."""
    # A struct join key is null-safe, so assignments with a null role ID can be revoked too.
    join_key = F.struct(identity_key("unique_identifier"), "role_id")
    is_grant = F.col("change") == "grant"
    revoked = changes.filter(~is_grant).withColumn("_pair", join_key)
    retained = anti_join(
        identity_roles.withColumn("_pair", join_key), revoked, "_pair"
    ).drop("_pair")
    return union_by_name(
        retained, changes.filter(is_grant).select("unique_identifier", "role_id")
    )
