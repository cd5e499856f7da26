"""The full governance cleanup as a single resumable pipeline."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.concurrency import run_concurrently
from stewardry.errors import PublishConflict
from stewardry.frames.keyed import alias_columns, single_row_df, only_in, union_by_name
from stewardry.functions.dates import as_utc
from stewardry.operators import content, identity, retention, roles
from stewardry.operators.rewrites import Rewrite
from stewardry.plans.run import Run
from stewardry.schemas import TableSet
from stewardry.snapshots import Draft, Snapshot, open_snapshot
from stewardry.sources.tables import Tables, load_tables

INPUTS = (*roles.REBUILD_TABLES, "identity_links", "responses", "response_answers")

Totals = dict[str, dict[str, int]]


class Stage(NamedTuple):
    """A pipeline stage: its job name, table rewrite, and measures to sum over the rewrite summary."""

    job: str
    plan: Callable[[TableSet], Rewrite]
    measures: Mapping[str, Column]

    def totals(self, rewrite: Rewrite) -> dict[str, int]:
        """Return the sum of each measure, or 0 if the summary is empty."""
        sums = rewrite.summary.agg(
            *[F.sum(column.cast("long")) for column in self.measures.values()]
        )
        return {
            name: total or 0
            for name, total in zip(self.measures, sums.first(), strict=True)
        }


def governance_run(
    spark: SparkSession,
    data_dir: str,
    *,
    response_cutoff: datetime = policy.RESPONSE_CUTOFF,
    content_cutoff: datetime = policy.CONTENT_CUTOFF,
    login_cutoff: datetime = policy.ADMIN_LOGIN_CUTOFF,
    protected: Sequence[str] = policy.PROTECTED_NAMES,
    run_time: datetime = policy.RUN_TIME,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Run identity migration, response retention, content purge and role reassignment in order.

    Each job reads the previous job's output, and is marked finished in the same commit that
    publishes its tables. When restarted with the same ``output_dir``, the run skips finished
    jobs and reuses its original run time. Returns the totals for each job.
    """
    tables = load_tables(spark, data_dir, *INPUTS)
    roles.require_roles(tables["app_roles"], policy.REBUILD_ROLES)
    settings = {
        "data_dir": tables.snapshot.root,
        "response_cutoff": as_utc(response_cutoff).isoformat(),
        "content_cutoff": as_utc(content_cutoff).isoformat(),
        "login_cutoff": as_utc(login_cutoff).isoformat(),
        "protected": list(protected),
    }
    with Run(spark, "governance_run", output_dir, preview=preview) as run:
        build_stages = partial(
            _build_stages, run, response_cutoff, content_cutoff, login_cutoff, protected
        )
        if preview:
            totals = _dry_run_stages(build_stages(run_time), tables)
        else:
            snapshot = _begin_or_resume(
                tables.snapshot, run.output_dir, settings, run_time
            )
            first_run_time = datetime.fromisoformat(snapshot.notes["run_time"])
            totals = _run_stages(build_stages(first_run_time), snapshot)
        run.report(**totals)
    rows = [
        F.struct(
            alias_columns(
                job=F.lit(job), measure=F.lit(measure), total=F.lit(total).cast("long")
            )
        )
        for job, measures in totals.items()
        for measure, total in measures.items()
    ]
    return single_row_df(spark).select(F.inline(F.array(*rows)))


def _build_stages(
    run: Run,
    response_cutoff: datetime,
    content_cutoff: datetime,
    login_cutoff: datetime,
    protected: Sequence[str],
    run_time: datetime,
) -> list[Stage]:
    def plan_retention(tables: TableSet) -> Rewrite:
        expired_ids = run.record(
            "expired", retention.get_expired_ids(tables["responses"], response_cutoff)
        )
        is_candidate = retention.is_candidate_answer(expired_ids)
        flagged_answers = only_in(
            tables["response_answers"].filter(is_candidate), expired_ids, "response_id"
        )
        frames_to_count = {"expired": expired_ids, "answers_flagged": flagged_answers}
        rewrite = retention.expire_responses(
            tables, expired_ids, response_cutoff, run_time, is_candidate
        )
        return Rewrite(
            union_by_name(
                *[
                    df.select(F.lit(1).alias(name))
                    for name, df in frames_to_count.items()
                ]
            ),
            rewrite.tables,
        )

    def plan_purge(tables: TableSet) -> Rewrite:
        return content.purge_content(
            tables["content_objects"], content_cutoff, run_time
        )

    def plan_reassignment(tables: TableSet) -> Rewrite:
        assignments = roles.reassign_roles(
            tables, login_cutoff, protected, keep_existing_admins=True
        )
        return roles.to_role_rewrite(run.record("assignments", assignments))

    def build_measures(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    purge_measures = {
        action: F.col("action") == action for action in ("hard_delete", "soft_delete")
    }
    return [
        Stage(
            "identity_migration",
            identity.strip_domains,
            {"values_changed": F.col("row_count")},
        ),
        Stage(
            "response_retention",
            plan_retention,
            build_measures("expired", "answers_flagged"),
        ),
        Stage("content_purge", plan_purge, purge_measures),
        Stage(
            "role_reassignment",
            plan_reassignment,
            {"pairs": F.lit(1), **build_measures("is_new")},
        ),
    ]


def _dry_run_stages(stages: Sequence[Stage], tables: TableSet) -> Totals:
    totals = {}
    for stage in stages:
        rewrite = stage.plan(tables)
        totals[stage.job] = stage.totals(rewrite)
        tables = {**tables, **rewrite.tables}
    return totals


def _begin_or_resume(
    source: Snapshot, output_dir: str, settings: Mapping[str, Any], run_time: datetime
) -> Snapshot:
    """Return the run's latest snapshot. The initial one only pins the input, settings and run time."""
    snapshot = open_snapshot(source.spark, output_dir)
    if "finished" not in snapshot.notes:
        notes = {
            "settings": settings,
            "run_time": as_utc(run_time).isoformat(),
            "finished": {},
        }
        return Draft(source, output_dir, "governance_run").commit(notes)
    if snapshot.notes["settings"] != settings:
        raise PublishConflict(
            f"{output_dir} holds a run with the settings {snapshot.notes['settings']};"
            " repeat them to resume it, or choose a new output folder"
        )
    return snapshot


def _run_stages(stages: Sequence[Stage], snapshot: Snapshot) -> Totals:
    tables = Tables(snapshot, *INPUTS)
    for stage in stages:
        if stage.job in snapshot.notes["finished"]:
            continue
        rewrite = stage.plan(tables)
        draft = Draft(snapshot)
        get_totals = partial(stage.totals, rewrite)
        write_tables = partial(draft.write_all, rewrite.tables)
        totals, _ = run_concurrently(snapshot.spark, [get_totals, write_tables])
        finished = {**snapshot.notes["finished"], stage.job: totals}
        snapshot = draft.commit({**snapshot.notes, "finished": finished})
        tables = {**tables, **Tables(snapshot, *rewrite.tables)}
    return snapshot.notes["finished"]
