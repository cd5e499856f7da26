"""Migrate directory accounts, such as ``CORP\\ann``, to unprefixed user names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.graph import connected_components
from stewardry.frames.keyed import lookup, membership, only_in, union_by_name
from stewardry.functions.logic import holds, is_non_empty
from stewardry.functions.names import (
    normalize_email,
    has_domain,
    identity_key,
    name_key,
    strip_domain,
)
from stewardry.operators.rewrites import Rewrite, update
from stewardry.schemas import TableSet
from stewardry.storage import materialize


@dataclass(frozen=True)
class NameColumn:
    """A table's user name column, optionally limited to ``kinds`` or excluding ``but_kinds``."""

    table: str
    column: str
    kinds: tuple[str, ...] = ()
    but_kinds: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.table}.{self.column}"

    def source(self) -> Column:
        """Return a row's source table on the platform, given by ``kind`` in unioned tables."""
        is_unioned = self.table in ("content_objects", "identity_links")
        return F.col("kind") if is_unioned else F.lit(self.table)

    def in_scope(self) -> Column:
        """Return a predicate for rows that have a non-null name and pass the kind filters."""
        condition = F.col(self.column).isNotNull()
        if self.kinds:
            condition &= F.col("kind").isin(*self.kinds)
        if self.but_kinds:
            condition &= ~F.col("kind").isin(*self.but_kinds)
        return condition


# Content kinds whose created_by column is migrated.
_MIGRATED_KINDS = (
    "survey",
    "invitation",
    "group",
    "panel",
    "folder",
    "content_folder",
    "content_item",
    "response_template",
    "appearance_preset",
)
ROLE_HOLDER_NAMES = NameColumn("identity_roles", "unique_identifier")
MIGRATED_COLUMNS = (
    ROLE_HOLDER_NAMES,
    NameColumn("responses", "unique_identifier"),
    NameColumn("identity_links", "identifier"),
    NameColumn("content_objects", "created_by", kinds=_MIGRATED_KINDS),
)
ACCOUNT_NAMES = NameColumn("credentials", "unique_identifier")
UNMIGRATED_COLUMNS = (
    ACCOUNT_NAMES,
    NameColumn("credentials", "created_by"),
    NameColumn("credentials", "modified_by"),
    NameColumn("login_activity", "unique_identifier"),
    NameColumn("content_objects", "modified_by"),
    NameColumn("content_objects", "created_by", but_kinds=_MIGRATED_KINDS),
)
MIGRATED_TABLES = tuple(name_column.table for name_column in MIGRATED_COLUMNS)


def extract_user_names(tables: TableSet, places: Sequence[NameColumn]) -> DataFrame:
    """Return one row per ``user_name`` occurrence in the given columns, with its ``identity_key``.

    ``place`` is formatted as ``table.column``. ``source`` is the table name, or the row's kind
    in a unioned table.
    """
    return union_by_name(
        *[
            tables[name_column.table]
            .filter(name_column.in_scope())
            .select(
                F.lit(str(name_column)).alias("place"),
                name_column.source().alias("source"),
                F.col(name_column.column).alias("user_name"),
            )
            for name_column in places
        ]
    ).select("*", identity_key("user_name"))


def extract_prefixed_names(
    tables: TableSet, places: Sequence[NameColumn] = MIGRATED_COLUMNS
) -> DataFrame:
    """Return the rows from :func:`extract_user_names` whose name has a domain prefix."""
    return extract_user_names(tables, places).filter(has_domain("user_name"))


def plain_key() -> Column:
    """Return the post-migration key: ``identity_key`` without its domain prefix."""
    return strip_domain("identity_key").alias("plain_key")


def strip_domains(
    tables: TableSet, places: Sequence[NameColumn] = MIGRATED_COLUMNS
) -> Rewrite:
    """Remove domain prefixes. The summary logs the old and new values for each source."""
    rewritten = {name_column.table: tables[name_column.table] for name_column in places}
    for name_column in places:
        updates = {name_column.column: strip_domain(name_column.column)}
        rewritten[name_column.table] = update(
            rewritten[name_column.table], name_column.in_scope(), **updates
        )
    change_log = (
        extract_prefixed_names(tables, places)
        .groupBy("source", F.col("user_name").alias("old_value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "source",
            "old_value",
            strip_domain("old_value").alias("new_value"),
            "row_count",
        )
    )
    return Rewrite(change_log, rewritten)


def migrated_usernames(change_log: DataFrame) -> DataFrame:
    """Return the distinct new names in a change log, with the number of values changed to each."""
    return change_log.groupBy(identity_key("new_value")).agg(
        F.min("new_value").alias("user_name"),
        F.sum("row_count").alias("values_changed"),
    )


def get_account_emails(credentials: DataFrame) -> DataFrame:
    """Return ``identity_key`` and normalized ``email`` (nullable) for each named credential."""
    return credentials.filter(ACCOUNT_NAMES.in_scope()).select(
        identity_key("unique_identifier"), normalize_email("email").alias("email")
    )


def find_import_candidates(tables: TableSet) -> DataFrame:
    """Return each migrated ``plain_key`` with its import ``status`` and email, if unambiguous."""
    migrated_keys = (
        extract_prefixed_names(tables)
        .select(plain_key())
        .filter(is_non_empty("plain_key"))
        .distinct()
    )
    existing_accounts = (
        get_account_emails(tables["credentials"])
        .groupBy(plain_key())
        .agg(
            F.count_distinct("email").alias("address_count"),
            F.min("email").alias("email"),
            F.bool_or(~has_domain("identity_key")).alias("taken"),
        )
    )
    address_count = F.col("address_count")
    status = (
        F.when(holds("taken"), "exists")
        .when(address_count == 1, "ready")
        .when(address_count > 1, "ambiguous")
        .otherwise("no_email")
    )
    return (
        migrated_keys.join(existing_accounts, "plain_key", "left")
        .fillna({"address_count": 0})
        .select(
            "plain_key",
            "address_count",
            F.when(address_count == 1, F.col("email")).alias("email"),
            status.alias("status"),
        )
    )


def import_accounts(credentials: DataFrame, imported: DataFrame) -> DataFrame:
    """Append a credential for each ``plain_key`` and ``email`` in an import file."""
    return union_by_name(
        credentials, imported.withColumnRenamed("plain_key", "unique_identifier")
    )


def get_cutover_outcomes(
    before: TableSet, after: TableSet, imported: DataFrame
) -> DataFrame:
    """Return each prefixed ``old_key`` with its new key, row counts and identity match outcome."""
    account_emails = get_account_emails(after["credentials"]).select("*", plain_key())
    prefixed = account_emails.filter(has_domain("identity_key"))
    unprefixed = account_emails.filter(~has_domain("identity_key"))
    old_accounts = membership(
        "identity_key",
        had_account=prefixed,
        same_address=only_in(prefixed.dropna(), unprefixed, ["plain_key", "email"]),
    )
    migrated = materialize(
        extract_prefixed_names(before)
        .groupBy("identity_key")
        .agg(plain_key(), F.count("*").alias("moved_rows"))
        .join(old_accounts, "identity_key", "left")
    )

    indicator = F.lit(1)
    owner_keys = extract_user_names(after, MIGRATED_COLUMNS).select(
        F.col("identity_key").alias("plain_key")
    )
    count_sources = {
        "account_rows": owner_keys,
        "credentials": unprefixed,
        "imports": imported,
    }
    new_accounts = (
        union_by_name(
            *[
                df.select("plain_key", indicator.alias(name))
                for name, df in count_sources.items()
            ]
        )
        .groupBy("plain_key")
        .agg(*[F.count(name).alias(name) for name in count_sources])
    )
    outcome = (
        F.when(~is_non_empty("plain_key") | (F.col("credentials") == 0), "no_account")
        .when(F.col("imports") > 0, "imported")
        .when(F.col("same_address"), "same_address")
        .otherwise("unconfirmed")
    )
    return (
        lookup(migrated, new_accounts, "plain_key")
        .fillna(0)
        .select(
            F.col("identity_key").alias("old_key"),
            "plain_key",
            "moved_rows",
            "account_rows",
            outcome.alias("outcome"),
            holds("had_account").alias("had_account"),
        )
    )


def cluster_accounts(credentials: DataFrame) -> DataFrame:
    """Cluster accounts linked by a shared unprefixed name, email address or phone number."""
    accounts = credentials.withColumn("node", name_key("unique_identifier")).filter(
        is_non_empty("node")
    )
    match_values = F.array(strip_domain("node"), normalize_email("email"), "phone_sms")
    match_keys = accounts.select(
        "node", F.posexplode(match_values).alias("sort", "value")
    )
    match_keys = match_keys.filter(is_non_empty("value"))
    # Link accounts that share a value to one hub account instead of generating pairwise edges.
    hubs = (
        match_keys.groupBy("value", "sort")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(F.col("other") != F.col("last"))
    )
    edges = lookup(match_keys, hubs, ["value", "sort"], "inner").select("node", "other")
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    return (
        accounts.select("node")
        .distinct()
        .join(lookup(components, clusters, "component"), "node", "left")
        .select(
            F.col("node").alias("identity_key"),
            F.coalesce("cluster_key", "node").alias("cluster_key"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def get_account_creators(credentials: DataFrame) -> DataFrame:
    """Return the ``creator_key`` from each account's earliest credential row."""
    creator = name_key("created_by")
    sort_key = F.struct(
        F.col("created").isNull(),
        "created",
        creator.isNull(),
        creator.alias("creator_key"),
    )
    return (
        credentials.filter(ACCOUNT_NAMES.in_scope())
        .groupBy(identity_key("unique_identifier"))
        .agg(F.min(sort_key)["creator_key"].alias("creator_key"))
    )
