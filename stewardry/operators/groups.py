"""Build contact groups from roles and keep their membership in sync."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.frames.keyed import (
    flag_matches,
    anti_join,
    single_row_df,
    only_in,
    union_by_name,
)
from stewardry.functions.json_text import json_object
from stewardry.functions.logic import holds
from stewardry.functions.names import identity_key, name_key
from stewardry.operators import requests
from stewardry.operators.content import filter_by_kind
from stewardry.operators.listings import summarize_receipts
from stewardry.operators.roles import (
    get_assigned_roles,
    get_roles_with_keys,
    role_members,
)
from stewardry.schemas import TableSet
from stewardry.sources.replies import is_success


def find_rejected_members(api_replies: DataFrame) -> DataFrame:
    """Return the users whose latest add-to-group request did not succeed."""
    rejected = summarize_receipts(api_replies, "group_member").filter(
        ~holds(is_success())
    )
    return rejected.select(F.col("entity_key").alias("identity_key"))


def group_from_role(
    tables: TableSet, role: str, group_name: str, rejected: DataFrame | None = None
) -> DataFrame:
    """Return the members of ``role`` as group candidates, ``accepted`` unless in ``rejected``."""
    candidates = role_members(tables, [role]).select(
        "identity_key",
        F.lit(group_name).alias("group_name"),
        F.col("user_name").alias("member_id"),
    )
    if rejected is None:
        return candidates.withColumn("accepted", F.lit(True))
    flagged = flag_matches(candidates, rejected, "identity_key", "refused")
    return flagged.select(*candidates.columns, (~F.col("refused")).alias("accepted"))


def plan_group_requests(
    spark: SparkSession, group_name: str, body_folder: str, body_digest: str
) -> requests.RequestPlan:
    """Build the outbox plan that creates a group, then sets its members from ``body_folder``."""

    def build_group_request(
        step: int, method: str, route: str, **body_kwargs: Column | str
    ) -> list[Column]:
        path = requests.build_path(route)
        return requests.build_request(
            "contact_group", F.lit(group_name), method, path, step=step, **body_kwargs
        )

    create_body = json_object(name=F.lit(group_name), description=F.lit(""))
    create_request = single_row_df(spark).select(
        build_group_request(1, "POST", requests.GROUPS, body=create_body)
    )
    members_kwargs = {"body_folder": body_folder, "body_digest": body_digest}
    members_request = single_row_df(spark).select(
        build_group_request(2, "PUT", requests.GROUP_MEMBERS, **members_kwargs)
    )
    is_same_group = requests.targets_resources("contact_group") & (
        F.col("entity_key") == group_name
    )
    return requests.RequestPlan(
        union_by_name(create_request, members_request), supersedes=is_same_group
    )


def get_group_members(identity_links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``group_id``, ``identity_key`` and ``user_name`` for member links of ``groups``.

    Links with a null identifier are excluded.
    """
    links = filter_by_kind(identity_links, "group_member").filter(
        F.col("identifier").isNotNull()
    )
    members = links.select(
        F.col("object_id").alias("group_id"),
        identity_key("identifier"),
        F.col("identifier").alias("user_name"),
    )
    return only_in(members, groups, "group_id")


def diff_role_groups(tables: TableSet) -> DataFrame:
    """Return the ``add`` and ``remove`` changes that sync groups with roles of the same name."""
    all_groups = filter_by_kind(tables["content_objects"], "group").select(
        F.col("object_id").alias("group_id"), name_key("name").alias("role_key")
    )
    role_groups = only_in(
        all_groups, get_roles_with_keys(tables["app_roles"]), "role_key"
    )
    memberships = union_by_name(
        _get_expected_members(role_groups, get_assigned_roles(tables)).withColumn(
            "due", F.lit(True)
        ),
        get_group_members(tables["identity_links"], role_groups).withColumn(
            "due", F.lit(False)
        ),
    )
    is_expected = F.col("due")
    change = F.when(F.bool_and(is_expected), "add").when(
        ~F.bool_or(is_expected), "remove"
    )
    return (
        memberships.groupBy("group_id", "identity_key")
        .agg(change.alias("change"), F.min("user_name").alias("user_name"))
        .filter(F.col("change").isNotNull())
    )


def _get_expected_members(groups: DataFrame, assigned_roles: DataFrame) -> DataFrame:
    """Return the expected members of each role group.

    The join key is salted because there are too few distinct roles to use the whole cluster.
    """
    num_salts = groups.sparkSession.sparkContext.defaultParallelism
    salted_members = assigned_roles.groupBy("role_key", "identity_key").agg(
        F.min("unique_identifier").alias("user_name"),
        F.pmod(F.hash("identity_key"), F.lit(num_salts)).alias("lane"),
    )
    salted_groups = groups.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    joined = salted_members.join(salted_groups, ["role_key", "lane"])
    return joined.select("group_id", "identity_key", "user_name")


def apply_group_changes(identity_links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from :func:`diff_role_groups` to the link table."""
    links = changes.select(
        "change",
        "identity_key",
        F.lit("group_member").alias("kind"),
        F.col("group_id").alias("object_id"),
        F.col("user_name").alias("identifier"),
    )
    added = links.filter(F.col("change") == "add")
    removed = links.filter(F.col("change") == "remove")
    keyed_links = identity_links.select("*", identity_key("identifier"))
    retained_links = anti_join(
        keyed_links, removed, ["identity_key", "object_id", "kind"]
    )
    return union_by_name(retained_links, added).select(*identity_links.columns)
