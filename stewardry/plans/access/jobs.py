"""Jobs that revoke unused admin roles and sync group membership with roles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy, storage
from stewardry.frames.keyed import flag_matches
from stewardry.functions.names import identity_key, to_name_keys
from stewardry.operators import activity, groups, listings, roles
from stewardry.operators.activity import ACTIVITY_TABLES
from stewardry.operators.roles import REBUILD_TABLES, ROLE_TABLES
from stewardry.plans.access.lists import export_name_lists
from stewardry.plans.run import Run
from stewardry.sinks.outbox import write_array_body
from stewardry.sources.tables import load_tables


def admin_status_report(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.LOGIN_CUTOFF,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify contacts who logged in after the cutoff as admins or non-admins, using API roles.

    Writes both name lists and returns the underlying login rows. Contacts whose role lookup failed
    are excluded from both lists and saved to the run's ``failed_lookups`` directory. With
    ``strict``, the job fails if the contact list is incomplete.
    """
    tables = load_tables(spark, data_dir, "api_replies", "login_activity")
    is_admin = F.arrays_overlap(
        "role_keys", F.lit(to_name_keys(policy.ADMIN_ROLES))
    ).alias("is_admin")
    with Run(spark, "admin_status_report", output_dir) as run:
        api_replies = tables["api_replies"]
        replies = run.read_replies(
            api_replies, "contacts", "contact_roles", strict=strict
        )
        api_contacts = activity.people(
            listings.get_items_with_id(replies, "contacts"), "id"
        )
        contact_roles = api_contacts.join(
            listings.extract_latest_roles(replies), "identity_key", "left"
        )
        contacts = run.record(
            "contacts", contact_roles.select("identity_key", "user_name", is_admin)
        )
        lookup_failed = F.col("is_admin").isNull()
        run.set_aside("failed_lookups", contacts.filter(lookup_failed).drop("is_admin"))

        recent_logins = roles.recent_contacts_by_status(
            contacts.filter(~lookup_failed), tables["login_activity"], login_cutoff
        )
        recent_logins = run.record("recent_logins", recent_logins)
        export_name_lists(run, recent_logins)
    return recent_logins


def least_privilege(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    remaining_roles: Sequence[str] = policy.ROLES_AFTER_DEMOTION,
    credit_style_editors: bool = False,
    strict: bool = False,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Enqueue requests to demote the API's contacts who have no admin activity after the cutoff.

    Returns the demoted contacts with their requests. Users exempted by their activity are saved
    to the run's ``active_names`` directory.
    """
    tables = load_tables(spark, data_dir, "api_replies", *ACTIVITY_TABLES)
    actors = activity.actors_since(
        tables, cutoff, activity.get_audit_rules(credit_style_editors)
    )
    with Run(spark, "least_privilege", output_dir, preview=preview) as run:
        replies = run.read_replies(tables["api_replies"], "contacts", strict=strict)
        active_users = run.record("active_names", actors.dropna())
        inactive_users = roles.inactive_contacts(
            listings.extract_latest_contacts(replies), active_users, protected
        )
        demotions = run.record(
            "demotions", roles.build_role_updates(inactive_users, remaining_roles)
        )
        run.count(active_names=active_users, demoted=demotions)
        run.enqueue(roles.plan_role_updates(demotions))
    return demotions


def replace_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.ACTIVITY_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    remaining_roles: Sequence[str] = policy.ROLES_AFTER_DEMOTION,
    credit_style_editors: bool = False,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Demote accounts with no admin activity after the cutoff by rewriting the role table.

    Returns the resulting distinct user-role pairs, each with the user's ``demoted`` flag.
    """
    tables = load_tables(spark, data_dir, *ROLE_TABLES, *ACTIVITY_TABLES)
    roles.require_roles(tables["app_roles"], remaining_roles)
    actors = activity.actors_since(
        tables, cutoff, activity.get_audit_rules(credit_style_editors)
    )
    inactive_users = roles.inactive_contacts(
        activity.get_accounts(tables["credentials"]), actors, protected
    )
    with Run(spark, "replace_roles", output_dir, preview=preview) as run:
        demoted_users = run.record("demotions", inactive_users)
        updated_roles = roles.replace_roles(tables, demoted_users, remaining_roles)
        published_roles = run.publish(
            {"identity_roles": updated_roles}, tables.snapshot
        )["identity_roles"]
    assignments = published_roles.select(
        identity_key("unique_identifier"), "role_id"
    ).distinct()
    return flag_matches(
        assignments, demoted_users, "identity_key", "demoted", probe=False
    )


def role_reassignment(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    keep_existing_admins: bool = True,
    case_sensitive: bool = False,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Rebuild all role assignments from each user's activity history and last login.

    Users with admin activity at any time and a login after the cutoff get the admin roles, so the
    job can promote users; all other accounts get the respondent roles. By default, existing admins
    also keep their current roles. Revocations and grants are published together. Returns the
    resulting user-role pairs with an ``is_new`` flag.
    """
    tables = load_tables(spark, data_dir, *REBUILD_TABLES)
    rebuilt_roles = roles.reassign_roles(
        tables, login_cutoff, protected, keep_existing_admins, case_sensitive
    )
    with Run(spark, "role_reassignment", output_dir, preview=preview) as run:
        rewrite = roles.to_role_rewrite(run.record("assignments", rebuilt_roles))
        run.publish(rewrite.tables, tables.snapshot)
    return rewrite.summary


def role_reset_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Rebuild the roles without exempting existing admins, and log every grant and revocation.

    Only rows with a protected or null user name are exempt. Returns the changes.
    """
    tables = load_tables(spark, data_dir, *REBUILD_TABLES)
    current_roles = tables["identity_roles"]
    grants = roles.build_target_grants(tables, login_cutoff, protected)
    with Run(spark, "role_reset_changes", output_dir, preview=preview) as run:
        changes = run.record(
            "changes", roles.compute_role_changes(current_roles, grants, protected)
        )
        run.publish(
            {"identity_roles": roles.apply_role_changes(current_roles, changes)},
            tables.snapshot,
        )
    return changes.select("identity_key", "role_id", "change")


def role_group(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = policy.GROUP_ROLE,
    group_name: str = policy.GROUP_NAME,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Enqueue API requests for a contact group made up of the users assigned ``role``.

    A single rejected name would fail the whole request, so users the server last rejected are
    excluded. The member list replaces the group's membership and cannot be sent in batches, so it
    is written as part files that the request references. Returns the candidates with an
    ``accepted`` flag.
    """
    tables = load_tables(spark, data_dir, *ROLE_TABLES, "api_replies")
    rejected_members = groups.find_rejected_members(tables["api_replies"])
    with Run(spark, "role_group", output_dir, preview=preview) as run:
        candidates = run.record(
            "candidates",
            groups.group_from_role(tables, role, group_name, rejected_members),
        )
        members = run.record(
            "members", candidates.filter(F.col("accepted")).drop("accepted")
        )
        run.count(members=members)
        if not preview:
            body_dir = storage.qualify_path(spark, run.folder("members_body"))
            digest = write_array_body(members.select("member_id"), body_dir)
            run.enqueue(groups.plan_group_requests(spark, group_name, body_dir, digest))
    return candidates


def role_group_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Sync the membership of each group named after a role with the users assigned that role.

    Returns the member additions and removals, and publishes the link table with both applied.
    """
    tables = load_tables(
        spark, data_dir, "content_objects", "identity_links", *ROLE_TABLES
    )
    with Run(spark, "role_group_sync", output_dir, preview=preview) as run:
        changes = run.record("changes", groups.diff_role_groups(tables))
        links = groups.apply_group_changes(tables["identity_links"], changes)
        run.publish({"identity_links": links}, tables.snapshot)
    return changes.select("group_id", "identity_key", "change")
