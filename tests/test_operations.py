"""Tests for snapshot publishing, restarts, previews and the CLI."""

import inspect
import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stewardry import cli, storage
from stewardry.catalog import load_jobs, get_expected_sql
from stewardry.errors import (
    InvalidSetting,
    NoSharedFolderError,
    PublishConflict,
    SchemaMismatch,
)
from stewardry.frames import keyed, skew
from stewardry.operators.rewrites import hard_delete
from stewardry.plans.operations import erasure
from stewardry.plans.operations.erasure import snapshot_erasure
from stewardry.plans.operations.governance import INPUTS, governance_run
from stewardry.plans.operations.recovery import outbox_resume, snapshot_restart
from stewardry.plans.retention.jobs import delete_batches, response_retention
from stewardry.snapshots import (
    Draft,
    TableFolderCleaner,
    open_snapshot,
    list_superseded_folders,
    write_snapshot,
)
from stewardry.sources.tables import load_table, load_tables
from tests.support import (
    assert_equals_sql,
    at,
    to_multiset,
    figures,
    read_json_lines,
    page,
    read_pending_requests,
    make_reply,
    settings,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


def inject_write_failure(patch, table, occurrence=1):
    """Make the nth write of ``table`` fail. Return a list recording each attempted write's table."""
    original_write, attempted_writes = Draft.write, []

    def failing_write(draft, name, *args, **kwargs):
        attempted_writes.append(name)
        if name == table and attempted_writes.count(name) == occurrence:
            raise SimulatedCrash
        original_write(draft, name, *args, **kwargs)

    patch.setattr(Draft, "write", failing_write)
    return attempted_writes


def read_table_contents(spark, data_dir, *table_names):
    return {
        name: to_multiset(df)
        for name, df in load_tables(spark, data_dir, *table_names).items()
    }


def test_crash_between_table_writes_publishes_neither_table(spark, data, monkeypatch):
    data_dir = data(
        responses=[{"response_id": 1, "last_edit": at("2020-01-01")}],
        response_answers=[(1, 1)],
    )
    original_tables = read_table_contents(
        spark, data_dir, "responses", "response_answers"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "response_answers")
        response_retention(spark, data_dir, output_dir=data_dir)
    assert list(Path(data_dir).glob("tables/*/responses/_SUCCESS"))
    assert read_table_contents(spark, data_dir, *original_tables) == original_tables

    response_retention(spark, data_dir, output_dir=data_dir)
    for name, rows in original_tables.items():
        assert to_multiset(load_table(spark, data_dir, name), "deleted") == to_multiset(
            [(True,)]
        )
        assert to_multiset(open_snapshot(spark, data_dir, version=0).read(name)) == rows


def test_second_commit_on_same_base_version_raises_conflict(spark, data):
    base = open_snapshot(spark, data())
    roles_df = base.read("app_roles")
    write_snapshot({"app_roles": roles_df.filter("role_id = 1")}, base)
    with pytest.raises(PublishConflict):
        write_snapshot({"app_roles": roles_df.filter("role_id = 2")}, base)
    assert to_multiset(
        load_table(spark, base.root, "app_roles"), "role_id"
    ) == to_multiset([(1,)])


def test_only_rerun_of_same_job_can_replace_output_snapshot(spark, data, out):
    input_dir, jobs = data(), load_jobs()
    for _ in range(2):
        jobs["content_purge"](spark, input_dir, output_dir=out)
    for other_job in ("identity_migration", "governance_run"):
        with pytest.raises(PublishConflict, match="another job"):
            jobs[other_job](spark, input_dir, output_dir=out)
    assert open_snapshot(spark, out).version == 2


def test_copied_output_dir_reads_its_own_tables(spark, data, out, tmp_path):
    base = open_snapshot(spark, data())
    write_snapshot({"app_roles": base.read("app_roles")}, base, out)
    copied_dir = shutil.copytree(out, tmp_path / "copy")
    tables = load_tables(spark, str(copied_dir), "app_roles", "responses")
    assert all("/copy/" in path for path in tables["app_roles"].inputFiles())
    assert tables["responses"].inputFiles() == base.read("responses").inputFiles()


def test_superseded_folders_include_old_versions_and_uncommitted_drafts(spark, data):
    base = open_snapshot(spark, data())
    roles_df = base.read("app_roles")
    first = write_snapshot(
        {"app_roles": roles_df, "responses": base.read("responses")}, base
    )
    second = write_snapshot({"app_roles": roles_df}, first)
    assert list_superseded_folders(spark, base.root) == first.folders["app_roles"]
    assert list_superseded_folders(spark, base.root, keep_versions=2) == []
    Draft(second).write("app_roles", roles_df)
    assert len(list_superseded_folders(spark, base.root, keep_versions=9)) == 1


@pytest.mark.parametrize("list_only", [False, True])
def test_erasure_removes_purged_rows_from_all_output_files(spark, data, out, list_only):
    input_dir = data(
        responses=[
            {"response_id": 1, "deleted": True, "deleted_date": at("2020-01-01")},
            (2,),
        ],
        response_answers=[(10, 1, None, "q", "purged"), (20, 2, None, "q", "kept")],
    )
    counts_df = snapshot_erasure(spark, input_dir, list_only=list_only, output_dir=out)
    assert to_multiset(
        counts_df.filter("table_name = 'response_answers'").drop("table_name")
    ) == to_multiset(
        [("before_erasure", 1, 1, 1), ("after_erasure", 1, 1, int(list_only))]
    )
    file_contents = [
        pq.read_table(file).to_pydict() for file in Path(out).rglob("*.parquet")
    ]
    assert (
        any("purged" in columns.get("answer", []) for columns in file_contents)
        == list_only
    )
    report = json.loads(next(Path(out).glob("runs/*erasure/report.json")).read_text())
    assert (len(report["erasable"]), len(report["not_erased"])) == (4, 4 * list_only)
    assert to_multiset(
        load_table(spark, out, "response_answers"), "answer"
    ) == to_multiset([("kept",)])
    assert load_table(spark, input_dir, "response_answers").count() == 2
    with pytest.raises(InvalidSetting):
        snapshot_erasure(spark, input_dir, output_dir=input_dir)


def max_partition_rows(df):
    return max(to_multiset(df.select(F.spark_partition_id())).values(), default=0)


def test_erasure_counts_rows_with_bounded_partition_size(spark, data, monkeypatch):
    max_partition_sizes = []

    def spy_membership(*args, **kwargs):
        membership_df = keyed.membership(*args, **kwargs)
        max_partition_sizes.append(max_partition_rows(membership_df))
        return membership_df

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(erasure, "membership", spy_membership)
    input_dir = data(
        responses=[
            {"response_id": 1, "deleted": True, "deleted_date": at("2020-01-01")},
            (0,),
        ],
        response_answers=[(key << 40, key % 2) for key in range(2000)],
    )
    counts_df = snapshot_erasure(spark, input_dir).filter(
        "table_name = 'response_answers'"
    )
    assert to_multiset(counts_df.drop("table_name")) == to_multiset(
        [("before_erasure", 1000, 1000, 1000), ("after_erasure", 1000, 1000, 0)]
    )
    assert max(max_partition_sizes) < 150


def test_large_hard_delete_joins_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_df = hard_delete(spark.range(2000), spark.range(100), "id")
        assert to_multiset(remaining_df) == to_multiset(
            [key] for key in range(100, 2000)
        )
        assert max_partition_rows(remaining_df) < 150


def test_cleaner_deletes_only_tracked_folders_and_is_idempotent(spark, data):
    base = open_snapshot(spark, data())
    tables = {"app_roles": base.read("app_roles")}
    untracked_snapshot = write_snapshot(tables, base)
    with TableFolderCleaner(spark, base.root) as cleaner:
        write_snapshot(tables, write_snapshot(tables, untracked_snapshot))
    for _ in range(2):
        cleaner.erase()
        assert (
            list_superseded_folders(spark, base.root)
            == untracked_snapshot.folders["app_roles"]
        )
    assert to_multiset(load_table(spark, base.root, "app_roles")) == to_multiset(
        tables["app_roles"]
    )


def test_rerun_completes_partial_outbox_without_duplicates(spark, messy_dir, out):
    planned_count = delete_batches(
        spark, messy_dir, batch_size=5, output_dir=out
    ).count()
    part_file = max(
        Path(out).glob("outbox/**/part-*.json"), key=lambda path: path.stat().st_size
    )
    part_file.unlink()
    assert len(read_json_lines(f"{out}/outbox")) < planned_count
    for _ in range(2):
        delete_batches(spark, messy_dir, batch_size=5, output_dir=out)
        bodies = [row["body"] for row in read_json_lines(f"{out}/outbox")]
        assert len(bodies) == len(set(bodies)) == planned_count


def test_pending_requests_are_written_to_retry_outbox_once(spark, messy_dir, out):
    first, second = (
        to_multiset(outbox_resume(spark, messy_dir, output_dir=out), "path")
        for _ in range(2)
    )
    retries = read_json_lines(f"{out}/retry")
    assert first == second == to_multiset([row["path"]] for row in retries)
    assert {row["method"] for row in retries} == {"POST", "PUT"}
    fields = ("request_id", "resource", "entity_key", "step", "method", "path", "body")
    assert set(read_pending_requests(out, *fields, outbox="retry")) <= set(
        read_pending_requests(out, *fields)
    )


def test_single_receipt_does_not_confirm_multi_batch_survey(spark, data, out):
    survey_by_response = {1: 10, 2: 10, 3: 20}
    input_dir = data(
        responses=[
            (key, survey_id, None, None, at("2020-01-01"))
            for key, survey_id in survey_by_response.items()
        ],
        api_replies=[
            make_reply(1, "bulk_delete", survey_id=10),
            make_reply(2, "bulk_delete", survey_id=20),
            page(3, "contacts", {"id": "idle"}),
        ],
    )
    delete_batches(spark, input_dir, batch_size=1, output_dir=out)
    pending_df = outbox_resume(
        spark, input_dir, outbox_dir=f"{out}/outbox", output_dir=out
    )
    assert to_multiset(pending_df, "entity_key", "attempts") == to_multiset(
        [("10", 1)] * 2
    )
    assert len(read_json_lines(f"{out}/outbox")) == 3


def test_snapshot_restart_rejects_input_dir_as_output_dir(spark, data):
    input_dir = data()
    with pytest.raises(InvalidSetting):
        snapshot_restart(spark, input_dir, output_dir=f"{input_dir}/")


@pytest.fixture(scope="module")
def unbroken(spark, messy_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("unbroken"))
    totals = to_multiset(governance_run(spark, messy_dir, output_dir=output_dir))
    return SimpleNamespace(
        folder=output_dir,
        totals=totals,
        tables=read_table_contents(spark, output_dir, *INPUTS),
    )


@pytest.mark.parametrize(
    ("table", "occasion", "writes_left"),
    [
        ("identity_links", 1, 8),
        ("response_answers", 1, 4),
        ("content_objects", 2, 2),
        ("identity_roles", 2, 1),
    ],
)
def test_restarted_run_matches_uninterrupted_run(
    spark, messy_dir, out, monkeypatch, unbroken, table, occasion, writes_left
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, table, occasion)
        governance_run(spark, messy_dir, output_dir=out)
    attempted_writes = inject_write_failure(monkeypatch, None)
    assert (
        to_multiset(
            governance_run(spark, messy_dir, output_dir=out, run_time=at("2030-01-01"))
        )
        == unbroken.totals
    )
    assert len(attempted_writes) == writes_left
    assert read_table_contents(spark, out, *INPUTS) == unbroken.tables


def test_resume_rejects_changed_cutoffs(spark, messy_dir, unbroken):
    with pytest.raises(PublishConflict, match="settings"):
        governance_run(
            spark,
            messy_dir,
            output_dir=unbroken.folder,
            response_cutoff=at("2020-01-01"),
        )


def test_governance_run_matches_jobs_run_sequentially(spark, messy_dir, out, unbroken):
    input_dir = messy_dir
    for name in (
        "identity_migration",
        "response_retention",
        "content_purge",
        "role_reassignment",
    ):
        load_jobs()[name](spark, input_dir, output_dir=out)
        input_dir = out
    assert read_table_contents(spark, out, *INPUTS) == unbroken.tables


def test_governance_run_joins_only_candidate_answers(
    spark, large_data_plans, data, out, monkeypatch
):
    old, new = at("2020-01-01"), at("2024-01-01")
    edits = [
        (1, old),
        (1, old),
        (2, new),
        (3, old),
        (500, new),
        (1000, old),
        (1001, None),
    ]
    # Each tuple is (response_id, deleted before the run, deleted after the run).
    cases = [
        (1, None, True),
        (1, True, True),
        (2, None, None),
        (3, False, True),
        (500, False, False),
        (1000, False, True),
        (1001, None, None),
        (None, None, None),
        (-7, False, False),
    ]
    answer_rows = [
        (key, row[0], None, "q", "a", row[1]) for key, row in enumerate(cases)
    ]
    input_dir = data(
        responses=[
            (key, 10, None, None, last_edit) for key, last_edit in [*edits, (None, old)]
        ],
        response_answers=answer_rows * 2,
    )
    joined_ids, original_lookup = [], keyed.lookup

    def spy_lookup(df, *args, **kwargs):
        if "answer_id" in df.columns:
            joined_ids.append({row.answer_id for row in df.collect()})
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(keyed, "lookup", spy_lookup)
    totals = to_multiset(governance_run(spark, input_dir, output_dir=out))
    assert ("response_retention", "answers_flagged", 6) in totals
    after_df = load_tables(spark, out, "response_answers")["response_answers"]
    expected = [(key, row[2]) for key, row in enumerate(cases)]
    assert to_multiset(after_df, "answer_id", "deleted") == to_multiset(expected * 2)
    assert joined_ids == [{0, 2, 3, 5}] * 2


def test_governance_run_validates_all_input_schemas_before_writing(spark, data, out):
    input_dir = Path(data())
    (input_dir / "login_activity.parquet").write_bytes(
        (input_dir / "app_roles.parquet").read_bytes()
    )
    with pytest.raises(SchemaMismatch):
        governance_run(spark, str(input_dir), output_dir=out)
    assert not Path(out).exists()


PREVIEW_JOBS = {
    name: job
    for name, job in load_jobs().items()
    if "preview" in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", PREVIEW_JOBS)
def test_preview_returns_result_without_writing(
    spark, messy_dir, out, monkeypatch, name
):
    for write_method in ("parquet", "json", "csv", "text", "save"):
        monkeypatch.delattr(DataFrameWriter, write_method)
    result_df = PREVIEW_JOBS[name](spark, messy_dir, output_dir=out, preview=True)
    assert_equals_sql(result_df, messy_dir, get_expected_sql(PREVIEW_JOBS[name]))
    assert not Path(out).exists()


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_shared_path(session, "scratch").startswith(
        "hdfs:///shared/stewardry/scratch/"
    )


def test_local_mode_falls_back_to_single_temp_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert storage.get_shared_folder(session) == storage.get_shared_folder(session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scratch_files = storage.materialize(spark.range(3)).inputFiles()
    assert scratch_files and not any(
        storage.exists(spark, path) for path in scratch_files
    )
    assert outer_df.count() == 3


def test_cli_passes_options_and_saves_result(spark, data, out, tmp_path):
    old_content = {
        "kind": "survey",
        "created_date": at("2024-01-01"),
        "last_sent": at("2024-01-01"),
    }
    input_dir = data(
        content_objects=[
            {**old_content, "object_id": 1},
            {**old_content, "object_id": 2, "kind": "invitation"},
        ]
    )
    options = [
        "--cutoff",
        "2024-02-01",
        "--kinds",
        "survey",
        "style",
        "--output-dir",
        out,
        "--save",
        f"{tmp_path}/result",
    ]
    assert cli.main(["content_purge", input_dir, *options]) == 0
    survey, invitation = (
        spark.read.parquet(f"{tmp_path}/result").orderBy("object_id").collect()
    )
    assert (survey.action, invitation.action) == ("soft_delete", "keep")
    assert survey.deleted_date > at("2025-01-01")
    assert figures(out)["snapshot"] == 1


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "replace_roles {data} --preview --remaining-roles Emperor",
            "no role named emperor",
        ),
        ("content_purge {data} --preview --kinds surveys", "no retention rule"),
        ("access_review {data}/elsewhere", "the table credentials is not at"),
        ("content_purge {data} --output-dir {out} --save {data}", "needs a new folder"),
    ],
)
def test_cli_reports_errors_without_traceback(
    spark, data, out, capsys, command, complaint
):
    assert cli.main(command.format(data=data(), out=out).split()) == 1
    assert complaint in capsys.readouterr().err
    assert not Path(out).exists()


@pytest.mark.parametrize("options", [[], ["--preview", "--protected"]])
def test_cli_requires_destination_and_rejects_empty_list(options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["least_privilege", "anywhere", *options])
    assert exc_info.value.code == 2


@pytest.mark.parametrize("name", load_jobs())
def test_every_job_has_cli_command_with_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in load_jobs() if f"`{name}`" not in readme] == []
