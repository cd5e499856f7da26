"""Reports on migration collisions, unmigrated usernames and relationships between accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.frames.graph import find_roots
from stewardry.frames.keyed import lookup, flag_matches, union_by_name
from stewardry.frames.ordered import split_into_batches, collect_sorted_lists
from stewardry.functions.names import has_domain
from stewardry.operators import identity, matching, roles
from stewardry.operators.identity import (
    ACCOUNT_NAMES,
    UNMIGRATED_COLUMNS,
    MIGRATED_COLUMNS,
    MIGRATED_TABLES,
    ROLE_HOLDER_NAMES,
    NameColumn,
    plain_key,
)
from stewardry.operators.roles import ROLE_TABLES
from stewardry.sources.tables import load_table, load_tables
from stewardry.storage import materialize


def identity_collisions(
    spark: SparkSession, data_dir: str, *, max_keys: int | None = None
) -> DataFrame:
    """Find distinct usernames that would collide after the migration.

    ``hits_plain_account`` flags merged usernames that match an existing account. If ``max_keys``
    is set, username lists over the limit are split across multiple rows.
    """
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES, "credentials")
    is_plain_account = (F.col("place") == str(ACCOUNT_NAMES)) & ~has_domain(
        "identity_key"
    )
    usernames = materialize(
        identity.extract_user_names(tables, (*MIGRATED_COLUMNS, ACCOUNT_NAMES))
        .groupBy("identity_key")
        .agg(plain_key(), F.bool_or(is_plain_account).alias("is_plain_account"))
    )
    key_stats = usernames.groupBy("plain_key").agg(
        F.count("*").cast("int").alias("key_count"),
        F.bool_or("is_plain_account").alias("hits_plain_account"),
    )
    collisions = lookup(
        usernames, key_stats.filter(F.col("key_count") > 1), "plain_key", "inner"
    )
    collisions = materialize(collisions.drop("is_plain_account"))
    if max_keys is None:
        key_lists = collect_sorted_lists(
            collisions, key_stats.columns, "identity_key", "batch"
        )
        old_keys = F.col("batch.identity_key")
    else:
        key_lists = split_into_batches(
            collisions, key_stats.columns, "identity_key", max_keys
        )
        old_keys = F.col("batch")
    return key_lists.select(
        "plain_key", old_keys.alias("old_keys"), "key_count", "hits_plain_account"
    )


def migration_role_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roles each user would gain when users with the same plain username are merged.

    Each user is compared with the merged username's combined roles, avoiding pairwise comparison.
    """
    tables = load_tables(spark, data_dir, *ROLE_TABLES, "credentials")
    role = F.struct("role_id", roles.is_admin_role().alias("is_admin_role"))
    assigned_roles = roles.get_assigned_roles(tables).select(
        "identity_key", role.alias("role")
    )
    all_users = identity.extract_user_names(tables, [ROLE_HOLDER_NAMES, ACCOUNT_NAMES])
    user_roles = materialize(
        union_by_name(assigned_roles, all_users.select("identity_key"))
        .groupBy("identity_key")
        .agg(F.collect_set("role").alias("own"))
        .select("*", plain_key())
    )
    merged_roles = (
        user_roles.select("plain_key", F.explode("own").alias("role"))
        .groupBy("plain_key", "role")
        .agg(F.count("*").alias("donors"))
    )
    return (
        lookup(user_roles, merged_roles, "plain_key", "inner")
        .filter(~F.array_contains("own", F.col("role")))
        .select(
            "identity_key", "role.role_id", "plain_key", "donors", "role.is_admin_role"
        )
    )


def migration_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List domain-prefixed usernames in the columns that the migration does not rewrite.

    ``is_split`` flags usernames that also appear in migrated columns, which would leave the user
    with two identities.
    """
    tables = load_tables(
        spark, data_dir, *MIGRATED_TABLES, "credentials", "login_activity"
    )
    unmigrated = (
        identity.extract_prefixed_names(tables, UNMIGRATED_COLUMNS)
        .groupBy(F.col("place").alias("source"), "identity_key")
        .agg(F.count("*").alias("row_count"))
    )
    return flag_matches(
        unmigrated, identity.extract_prefixed_names(tables), "identity_key", "is_split"
    )


def orphan_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usernames that are referenced by roles, links, content or responses but have no account."""
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES, "credentials")
    sources = {
        "role_rows": ROLE_HOLDER_NAMES,
        "link_rows": NameColumn("identity_links", "identifier"),
        "content_rows": NameColumn("content_objects", "created_by"),
        "response_rows": NameColumn("responses", "unique_identifier"),
        "account_rows": ACCOUNT_NAMES,
    }
    count_exprs = [
        F.count_if(F.col("place") == str(source)).alias(name)
        for name, source in sources.items()
    ]
    counts = (
        identity.extract_user_names(tables, list(sources.values()))
        .groupBy("identity_key")
        .agg(*count_exprs)
    )
    return counts.filter(F.col("account_rows") == 0).drop("account_rows")


def account_match_suggestions(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Suggest the most likely accounts for each migrated username without an email address.

    An account matches if the username was invited at its email, shares its phone number, or
    fuzzy-matches its username or email, allowing for punctuation, word order, numbers, initials
    and a typo. ``evidence`` is the strongest match type, and ``score`` (at most 1) decreases as
    more accounts match in the same way. Unmatched usernames are omitted.
    """
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES, "credentials")
    candidates = identity.find_import_candidates(tables).filter(
        F.col("status") == "no_email"
    )
    return matching.suggest_accounts(candidates, tables, top)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person, ahead of merging them.

    Clusters are the connected components of accounts linked by a shared plain username, email or
    phone number. Each cluster is identified by its smallest key.
    """
    return identity.cluster_accounts(load_table(spark, data_dir, "credentials"))


def provisioning_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account's chain of creators back to the root account.

    ``root_key`` and ``depth`` are null if the chain contains a cycle.
    """
    creators = identity.get_account_creators(load_table(spark, data_dir, "credentials"))
    chains = find_roots(creators.toDF("node", "parent"))
    return chains.withColumn("depth", F.col("depth").cast("int")).withColumnsRenamed(
        {"node": "identity_key", "parent": "creator_key", "root": "root_key"}
    )
