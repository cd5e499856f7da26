"""Tests for physical plan properties that affect job scalability."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from stewardry.catalog import load_jobs
from stewardry.frames import keyed, ordered, skew
from stewardry.operators import captures, identity, listings
from stewardry.plans.operations.governance import Stage
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_table, load_tables
from tests.support import get_physical_plan, sample_dir, settings


def plan(spark, job):
    return get_physical_plan(load_jobs()[job](spark, sample_dir("sf0.001")))


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("expired_responses", "LessThan(last_edit"),
        ("content_purge_plan", "LessThan(last_sent"),
        ("admin_activity_audit", "GreaterThan(modified_date"),
        ("role_change_preview", "GreaterThan(last_login"),
        ("migrated_usernames", "StringContains(identifier"),
        ("demotable_contacts", "EqualTo(resource,contacts)"),
        ("email_summary", "EqualTo(language_code,en-US)"),
        ("device_breakdown", "EqualTo(question,userAgent)"),
    ],
)
def test_filters_are_pushed_down(spark, job, pushed):
    assert any(
        pushed in line for line in re.findall(r"PushedFilters: .*", plan(spark, job))
    )


def test_audit_scans_each_table_once_and_shuffles_once(spark):
    plan_text = plan(spark, "admin_activity_audit")
    assert (
        count_plan_nodes(plan_text, "Scan parquet"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (2, 1)


@pytest.mark.parametrize(
    "job",
    [
        "soft_delete",
        "hard_delete",
        "content_purge",
        "recipient_batches",
        "campaign_requests",
        "decoded_email_scan",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, job):
    assert count_plan_nodes(plan(spark, job), "Exchange") == 0


def test_migration_rewrites_tables_without_shuffle(spark):
    tables = load_tables(spark, sample_dir("sf0.001"), *identity.MIGRATED_TABLES)
    migrated_tables = identity.strip_domains(tables).tables
    assert [
        count_plan_nodes(get_physical_plan(df), "Exchange")
        for df in migrated_tables.values()
    ] == [0] * 4


@pytest.mark.parametrize(
    "job", ["retention_counts", "survey_purge_impact", "deletion_integrity_audit"]
)
def test_answer_counts_prune_answer_column(spark, job):
    assert not re.search(r"ReadSchema: .*\banswer:", plan(spark, job))


@pytest.mark.parametrize("job", ["email_summary", "survey_text_search", "find_emails"])
def test_export_content_is_never_shuffled(spark, job):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan(spark, job), re.MULTILINE
    )
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )


def test_page_and_items_are_each_parsed_once(spark):
    replies_df = parse_replies(
        load_table(spark, sample_dir("sf0.001"), "api_replies"), "responses"
    )
    items_df = listings.get_items_with_id(replies_df, "responses").filter(
        "last_edit IS NOT NULL"
    )
    plan_text = get_physical_plan(items_df.select("id", "last_edit"))
    conditional_parses = re.findall(
        r"CASE WHEN \(Contains\(body.*? THEN \S*from_json\(", plan_text
    )
    assert len(conditional_parses) == 1 and plan_text.count("from_json(") == 2 + 1


def test_only_input_with_few_files_is_repartitioned(spark, tmp_path):
    single_file_df = load_table(spark, sample_dir("sf0.1"), "api_replies")
    single_file_df.repartition(64).write.parquet(str(tmp_path / "many"))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert (
        count_plan_nodes(get_physical_plan(parse_replies(multi_file_df)), "Exchange")
        == 0
    )
    has_idle_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        count_plan_nodes(get_physical_plan(parse_replies(single_file_df)), "Exchange")
        == has_idle_cores
    )


def test_top_n_limit_is_applied_per_partition_before_shuffle(spark):
    limit_modes = re.findall(
        r"Arguments: .*row_number\(\), 3, (\w+)",
        plan(spark, "account_match_suggestions"),
    )
    assert limit_modes.count("Partial") == limit_modes.count("Final") == 2


@pytest.fixture
def written_plans(monkeypatch):
    """Record each DataFrame's physical plan immediately before it is written."""
    plans = []

    def spy_on_write(write):
        return lambda writer, *args, **kwargs: (
            plans.append(get_physical_plan(writer._df))
            or write(writer, *args, **kwargs)
        )

    for name in ("parquet", "json", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on_write(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.mark.parametrize(
    ("job", "table", "scans", "joins", "shuffles"),
    [
        ("device_capture_overlay", "response_answers", 3, 1, 3),
        ("overlay_captured", "device_captures", 1, 1, 3),
        ("response_page_upsert", "responses", 2, 2, 6),
        ("contact_page_upsert", "credentials", 2, 2, 6),
        ("hard_delete", "content_objects", 1, 0, 0),
    ],
)
def test_rewrite_is_computed_once(
    spark, large_data_plans, written_plans, job, table, scans, joins, shuffles
):
    plan_text = "\n".join([plan(spark, job), *written_plans])
    assert len(re.findall(rf"Location: .*/{table}.parquet", plan_text)) == scans
    assert (
        count_plan_nodes(plan_text, "SortMergeJoin"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (joins, shuffles)


def test_resume_scans_its_outbox_once(spark, large_data_plans, written_plans):
    plan_text = "\n".join([plan(spark, "outbox_resume"), *written_plans])
    assert count_plan_nodes(plan_text, "Scan json") == 1


def test_skewed_group_member_uses_salted_join(
    spark, large_data_plans, written_plans, data
):
    input_dir = data(
        content_objects=[(key, "group") for key in range(600)],
        identity_links=[("group_member", key, "kiosk") for key in range(600)],
        credentials=[("kiosk", "kiosk@example.org")],
    )
    assert load_jobs()["group_recipient_lists"](spark, input_dir).count() == 600
    assert any(
        "email#" in plan_text and "_offset#" in plan_text for plan_text in written_plans
    )


@pytest.mark.parametrize(("is_hot", "samples"), [(False, 1), (True, 2)])
def test_export_resamples_answers_only_to_salt_hot_keys(
    spark, large_data_plans, written_plans, data, monkeypatch, is_hot, samples
):
    input_dir = data(
        responses=[(0,)],
        response_answers=[
            (key, 0 if is_hot else key, None, "userAgent") for key in range(600)
        ],
        device_captures=[(1, 0, "userAgent", "seen")],
    )
    find_hot_keys = Mock(wraps=skew.find_hot_keys)
    for module in (keyed, ordered):
        monkeypatch.setattr(module, "find_hot_keys", find_hot_keys)
    load_jobs()["response_export"](spark, input_dir)
    assert find_hot_keys.call_count == samples
    assert any("_offset#" in plan_text for plan_text in written_plans) == is_hot


def test_outlier_capture_does_not_widen_answer_scan_range(spark, data):
    rows = [(key, key, "userAgent", "seen") for key in (5, 900_000, 900_001)]
    tables = load_tables(
        spark, data(device_captures=rows), "response_answers", "device_captures"
    )
    latest_captures = captures.get_latest_captures(tables["device_captures"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = get_physical_plan(
            captures.captured_answers(tables["response_answers"], latest_captures)
        )
    assert re.findall(r"ThanOrEqual\(response_id,(\d+)", plan_text)[:4] == [
        "5",
        "5",
        "900000",
        "900001",
    ]


def test_governance_run_counts_flagged_answers_without_grouping(
    spark, data, monkeypatch
):
    summary_plans = {}

    def record_summary_plan(stage, rewrite):
        summary_plans[stage.job] = get_physical_plan(rewrite.summary)
        return {"rows": 0}

    monkeypatch.setattr(Stage, "totals", record_summary_plan)
    load_jobs()["governance_run"](spark, data(), preview=True)
    plan_text = summary_plans["response_retention"]
    assert "LeftSemi" in plan_text and "count(" not in plan_text
