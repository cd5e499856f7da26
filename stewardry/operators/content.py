"""Retention rules for invitations, dashboards, surveys and styles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.functions.dates import is_before
from stewardry.functions.logic import any_of, holds, is_live
from stewardry.operators import requests
from stewardry.operators.rewrites import Rewrite, soft_delete


def is_custom_style() -> Column:
    """Return a predicate for styles that are neither built in nor named Default."""
    return F.col("is_editable") & ~F.lower("name").eqNullSafe("default")


def _is_dashboard() -> Column:
    return F.col("report_type") == "Dashboard"


def _is_unused_custom_style() -> Column:
    return ~F.col("in_use") & is_custom_style()


@dataclass(frozen=True)
class RetentionRule:
    """Expiration criteria and deletion settings for one kind of content."""

    step: int
    kind: str
    date_column: str
    delete_mode: str
    route: str
    guard: Callable[[], Column] | None = None

    def expires(self, cutoff: datetime) -> Column:
        """Return a predicate for expired rows. Rows with a null date or flag are retained."""
        is_before_cutoff = (F.col("kind") == self.kind) & is_before(
            self.date_column, cutoff
        )
        return is_before_cutoff & self.guard() if self.guard else is_before_cutoff


# Listed in deletion order: a survey's dependents come before the survey, and styles come last.
RULES = (
    RetentionRule(1, "invitation", "last_sent", "hard", requests.DELETE_INVITATION),
    RetentionRule(
        2, "report", "modified_date", "hard", requests.DELETE_REPORT, _is_dashboard
    ),
    RetentionRule(3, "survey", "created_date", "soft", requests.DELETE_SURVEY, is_live),
    RetentionRule(
        4,
        "style",
        "created_date",
        "hard",
        requests.DELETE_STYLE,
        _is_unused_custom_style,
    ),
)
KINDS = tuple(rule.kind for rule in RULES)


def get_retention_rules(kinds: Sequence[str]) -> list[RetentionRule]:
    """Return the rules for ``kinds``. Unknown kinds raise so typos are not silently skipped."""
    if unknown := set(kinds) - set(KINDS):
        raise InvalidSetting(
            f"no retention rule for {sorted(unknown)}; choose among {KINDS}"
        )
    return [rule for rule in RULES if rule.kind in kinds]


def expires(cutoff: datetime, kinds: Sequence[str] = KINDS) -> Column:
    """Return a predicate for rows that have expired under any rule for ``kinds``."""
    return any_of(rule.expires(cutoff) for rule in get_retention_rules(kinds))


def find_expired_content(
    content: DataFrame, cutoff: datetime, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return the rows that have expired under the rules for ``kinds``."""
    # Also filter on kind and date separately, since the guards cannot be pushed down to Parquet.
    is_before_cutoff = any_of(
        is_before(rule.date_column, cutoff) for rule in get_retention_rules(kinds)
    )
    return filter_by_kind(content, *kinds).filter(
        is_before_cutoff & expires(cutoff, kinds)
    )


def _by_rule(get_value: Callable[[RetentionRule], Column | str | int]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == rule.kind, get_value(rule)) for rule in RULES]
    )


def content_purge_plan(
    content: DataFrame, cutoff: datetime, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return each expired object with its deletion step, API path and delete mode.

    All rules evaluate the same input, so a style left unused by this plan waits for the next run.
    ``survey_id`` is an invitation's parent survey, which the API needs to address it.
    """
    return find_expired_content(content, cutoff, kinds).select(
        _by_rule(lambda rule: requests.build_path(rule.route)).alias("path"),
        _by_rule(lambda rule: rule.step).alias("step"),
        "kind",
        "object_id",
        F.when(F.col("kind") == "invitation", F.col("parent_id")).alias("survey_id"),
        _by_rule(lambda rule: rule.delete_mode).alias("delete_mode"),
    )


def plan_delete_requests(plan: DataFrame, kinds: Sequence[str]) -> requests.RequestPlan:
    """Build the outbox plan for :func:`content_purge_plan`.

    Requests for kinds not in ``kinds`` stay pending.
    """
    object_id = F.col("object_id")
    path = F.col("path")
    step = F.col("step")
    delete_requests = plan.select(
        requests.build_request("content_delete", object_id, "DELETE", path, step=step)
    )
    is_planned = step.isin([rule.step for rule in get_retention_rules(kinds)])
    return requests.RequestPlan(
        delete_requests,
        supersedes=requests.targets_resources("content_delete") & is_planned,
    )


def drop_hard_deleted(content: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop the content rows that have expired under a hard-delete rule."""
    kinds = [rule.kind for rule in RULES if rule.delete_mode == "hard"]
    return content.filter(~holds(expires(cutoff, kinds)))


def purge_content(
    content: DataFrame, cutoff: datetime, now: datetime, kinds: Sequence[str] = KINDS
) -> Rewrite:
    """Apply the rules to the content table. The summary lists every input row's ``action``."""
    delete_action = _by_rule(lambda rule: f"{rule.delete_mode}_delete")
    classified = content.withColumn(
        "_action", F.when(expires(cutoff, kinds), delete_action).otherwise("keep")
    )
    action = F.col("_action")
    updated = soft_delete(classified, action == "soft_delete", now)
    return Rewrite(
        updated.select(
            "object_id", "kind", action.alias("action"), "deleted", "deleted_date"
        ),
        {"content_objects": updated.filter(action != "hard_delete").drop("_action")},
    )


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Return the content objects or links of the given kinds."""
    return df.filter(F.col("kind").isin(*kinds))


def live_surveys(content: DataFrame) -> DataFrame:
    """Return non-deleted surveys, with ``object_id`` renamed to ``survey_id``."""
    return (
        filter_by_kind(content, "survey")
        .filter(is_live())
        .withColumnRenamed("object_id", "survey_id")
    )
