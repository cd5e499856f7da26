"""Administrative activity derived from the creator and editor columns of content and accounts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import alias_columns, union_by_name
from stewardry.functions.dates import is_after
from stewardry.functions.logic import any_of
from stewardry.functions.names import identity_key
from stewardry.schemas import TableSet


@dataclass(frozen=True)
class AttributionRule:
    """Rule that attributes an action to the user in the ``actor`` column of ``table``.

    ``kinds`` filters the content table. A row counts as an action if its ``witness`` column is
    non-null; ``witness`` defaults to the ``actor`` column.
    """

    table: str
    action: str
    actor: str
    date: str | None
    kinds: tuple[str, ...] = ()
    witness: str | None = None

    def applies(self, since: datetime | None) -> Column:
        """Return a predicate for rows that match this rule, strictly after ``since`` if given."""
        condition = F.col(self.witness or self.actor).isNotNull()
        if self.kinds:
            condition &= F.col("kind").isin(*self.kinds)
        if since is not None:
            condition &= is_after(self.date, since) if self.date else F.lit(False)
        return condition

    def entry(self) -> Column:
        """Build a struct of ``action``, ``user_name`` and ``acted_at``."""
        acted_at = F.col(self.date) if self.date else F.lit(None).cast("timestamp_ntz")
        return F.struct(
            alias_columns(
                action=F.lit(self.action),
                user_name=F.col(self.actor),
                acted_at=acted_at,
            )
        )


def _creation_rule(*kinds: str) -> AttributionRule:
    return AttributionRule(
        "content_objects", "create", "created_by", "created_date", kinds
    )


def _edit_rule(*kinds: str) -> AttributionRule:
    return AttributionRule(
        "content_objects", "modify", "modified_by", "modified_date", kinds
    )


_CONTENT_CREATION_RULE = _creation_rule(
    "survey", "invitation", "style", "report", "group"
)
_ACCOUNT_CREATION_RULE = AttributionRule(
    "credentials", "create", "created_by", "created"
)

CONTENT_ACTIVITY_RULES = (
    _CONTENT_CREATION_RULE,
    _edit_rule("survey", "style", "report", "group"),
)
DATED_ACTIVITY_RULES = (*CONTENT_ACTIVITY_RULES, _ACCOUNT_CREATION_RULE)
ALL_ACTIVITY_RULES = (
    *DATED_ACTIVITY_RULES,
    _creation_rule("folder"),
    AttributionRule("credentials", "modify", "modified_by", None),
)

# The platform's existing audit attributes a style edit to the style's creator, so it can count an
# inactive creator as active and miss an active editor. DATED_ACTIVITY_RULES uses the editor.
EDITED_STYLE_CREATOR_RULE = AttributionRule(
    "content_objects",
    "own_edited",
    "created_by",
    "modified_date",
    ("style",),
    "modified_by",
)
AUDIT_ACTIVITY_RULES = (
    _CONTENT_CREATION_RULE,
    _edit_rule("survey", "report", "group"),
    EDITED_STYLE_CREATOR_RULE,
    _ACCOUNT_CREATION_RULE,
)

ACTIVITY_KINDS = (
    "survey",
    "report",
    "style",
    "group",
    "invitation",
    "folder",
    "credential",
)
ACTIVITY_TABLES = ("content_objects", "credentials")


def get_audit_rules(credit_style_editors: bool) -> Sequence[AttributionRule]:
    """Return the default audit rules, or the variant that attributes style edits to the editor."""
    return DATED_ACTIVITY_RULES if credit_style_editors else AUDIT_ACTIVITY_RULES


def actions(
    tables: TableSet, rules: Sequence[AttributionRule], since: datetime | None = None
) -> DataFrame:
    """Return one row per attributed action, using a single filtered scan of each table.

    The columns are ``object_id``, ``kind``, ``action``, ``user_name``, ``acted_at`` and
    ``identity_key``. Account actions have the kind ``credential`` and a null ``object_id``.
    """
    object_columns_by_table = {
        "content_objects": ["object_id", "kind"],
        "credentials": alias_columns(
            object_id=F.lit(None).cast("long"), kind=F.lit("credential")
        ),
    }
    action_dfs = []
    for table, object_columns in object_columns_by_table.items():
        table_rules = [
            (rule.applies(since), rule) for rule in rules if rule.table == table
        ]
        if table_rules:
            entries = F.array(
                *[F.when(condition, rule.entry()) for condition, rule in table_rules]
            )
            matched = tables[table].filter(
                any_of(condition for condition, _ in table_rules)
            )
            action_dfs.append(matched.select(*object_columns, F.inline(entries)))
    return (
        union_by_name(*action_dfs)
        .filter(F.col("action").isNotNull())
        .select("*", identity_key("user_name"))
    )


def people(df: DataFrame, name_column: str) -> DataFrame:
    """Deduplicate ``name_column`` by ``identity_key``, keeping the minimum as ``user_name``."""
    user_names = df.select(F.col(name_column).alias("user_name"))
    return user_names.groupBy(identity_key("user_name")).agg(
        F.min("user_name").alias("user_name")
    )


def actors_since(
    tables: TableSet,
    cutoff: datetime,
    rules: Sequence[AttributionRule] = AUDIT_ACTIVITY_RULES,
) -> DataFrame:
    """Return users active strictly after the cutoff. Unattributed actions yield a row of nulls."""
    return people(actions(tables, rules, cutoff), "user_name")


def actors_ever(tables: TableSet) -> DataFrame:
    """Return users with administrative activity at any time."""
    return people(actions(tables, ALL_ACTIVITY_RULES), "user_name")


def recent_logins(logins: DataFrame, cutoff: datetime) -> DataFrame:
    """Return logins strictly after the cutoff."""
    return logins.filter(is_after("last_login", cutoff))


def get_valid_logins(logins: DataFrame) -> DataFrame:
    """Return ``identity_key`` and ``last_login`` for logins where both are non-null."""
    is_valid = F.col("unique_identifier").isNotNull() & F.col("last_login").isNotNull()
    return logins.filter(is_valid).select(
        identity_key("unique_identifier"), "last_login"
    )


def last_logins(logins: DataFrame) -> DataFrame:
    """Return the latest ``last_login`` for each ``identity_key``."""
    return (
        get_valid_logins(logins)
        .groupBy("identity_key")
        .agg(F.max("last_login").alias("last_login"))
    )


def get_accounts(credentials: DataFrame) -> DataFrame:
    """Return the distinct users who have a credential."""
    return people(
        credentials.filter(F.col("unique_identifier").isNotNull()), "unique_identifier"
    )
