"""Test ingestion: schema validation, JDBC sources, landing files and API page upserts."""

import json
import uuid
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stewardry.catalog import load_jobs
from stewardry.errors import IncompleteInputError, SchemaMismatch
from stewardry.frames import keyed, skew
from stewardry.operators.merges import merge_responses
from stewardry.plans.ingest.jobs import (
    contact_page_upsert,
    reply_quarantine,
    response_page_upsert,
)
from stewardry.plans.ingest.reports import pull_gate
from stewardry.plans.retention.jobs import response_retention
from stewardry.schemas import TABLES, conform_to_schema
from stewardry.sources.files import scan_child_pages, scan_exports
from stewardry.sources.folders import read_whole_files
from stewardry.sources.replies import ITEM_SCHEMAS
from stewardry.sources.tables import load_table
from tests.support import (
    query_rows,
    at,
    to_multiset,
    figures,
    page,
    get_physical_plan,
    make_reply,
    get_run_output_path,
    settings,
    values,
)


def test_schema_validation_reports_all_mismatches(spark):
    campaigns = (
        spark.createDataFrame([], TABLES["campaigns"])
        .drop("name")
        .withColumns(
            {
                "message": F.col("message").dropFields("subject"),
                "recipients": F.array(F.lit(1)),
            }
        )
    )
    with pytest.raises(SchemaMismatch) as error:
        conform_to_schema(campaigns, "campaigns")
    assert str(error.value).split("; ") == [
        "campaigns.name is missing",
        "campaigns.message.subject is missing",
        "campaigns.recipients[] is int, not string",
    ]


def test_conform_to_schema_converts_timestamps_to_utc_and_keeps_extra_columns(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        logins = spark.sql(
            "SELECT NULL AS unique_identifier,"
            " TIMESTAMP '2024-01-01 00:00:00Z' AS last_login, 7 AS extra"
        )
        assert to_multiset(conform_to_schema(logins, "login_activity")) == to_multiset(
            [(None, at("2024-01-01"), 7)]
        )


def test_rewrite_preserves_undeclared_columns(spark, messy_dir, tmp_path, out):
    for name in ("responses", "response_answers"):
        df = load_table(spark, messy_dir, name)
        df.withColumn("extra", F.col(df.columns[0])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    response_retention(spark, str(tmp_path), output_dir=out)
    for name in ("responses", "response_answers"):
        df = load_table(spark, out, name)
        assert df.columns == [*TABLES[name].names, "extra"]
        assert values(df, "extra") == values(
            load_table(spark, messy_dir, name), df.columns[0]
        )


@pytest.fixture
def database(spark):
    """Provide a loader that fills an embedded database (no open port) and returns its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

    def populate_database(**tables):
        for name, df in tables.items():
            df.write.jdbc(url, name)
        return url

    return populate_database


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


PAGES = {
    "survey_id=10/page-1.json": '{\n  "items": [{"id": 1}, {"id": 2}]\n}\n',
    "survey_id=10/page-2.json": '{"items":[]}',
    "survey_id=20/page-1.json": '{"items":[{"id":3}]}',
    "survey_id=30/page-1.json": '{"items":[{"id":4}]}',
}


def test_child_pages_are_joined_to_listed_parents(spark, tmp_path):
    parents = spark.createDataFrame([(10,), (20,), (20,)], "survey_id long")
    folder = write_landing_files(tmp_path, {**PAGES, "survey_id=20/page-2.json": "[]"})
    items, invalid_pages = scan_child_pages(
        spark, folder, ITEM_SCHEMAS["responses"], parents, strict=False
    )
    assert to_multiset(invalid_pages, "survey_id", "reason") == to_multiset(
        [(20, "wrong_shape")]
    )
    assert to_multiset(items, "survey_id", "id") == to_multiset(
        [(10, 1), (10, 2), (20, 3)]
    )


def test_hot_key_detection_does_not_parse_child_items(
    spark, tmp_path, monkeypatch, large_data_plans
):
    sampled_plans = []

    def spy_find_hot_keys(rows, fingerprint):
        sampled_plans.append(get_physical_plan(rows))
        return skew.find_hot_keys(rows, fingerprint)

    monkeypatch.setattr(keyed, "find_hot_keys", spy_find_hot_keys)
    hot_key_pages = {
        f"survey_id=40/{index}.json": '{"items":[null,{"id":5}]}'
        for index in range(100)
    }
    edge_case_pages = {
        "orphan.json": '{"items":[{"id":6}]}',
        "survey_id=30/page-2.json": "[]",
    }
    parents = spark.createDataFrame([(20,), (40,), (40,), (None,)], "survey_id long")
    folder = write_landing_files(tmp_path, PAGES | hot_key_pages | edge_case_pages)
    items, invalid_pages = scan_child_pages(
        spark, folder, ITEM_SCHEMAS["responses"], parents, strict=False
    )
    assert items.columns == ["file", "item_pos", "id", "last_edit", "survey_id"]
    assert to_multiset(items, "survey_id", "item_pos", "id") == to_multiset(
        [(20, 1, 3), *[(40, 1, None), (40, 2, 5)] * 100]
    )
    assert to_multiset(invalid_pages, "survey_id", "reason") == to_multiset(
        [(30, "wrong_shape")]
    )
    assert len(sampled_plans) == 1 and "from_json" not in sampled_plans[0]


def test_scan_exports_includes_empty_and_missing_versions(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {"survey_id=1/export_id=1.json": "{}", "survey_id=1,export_id=2": ""}
    )
    expected = spark.createDataFrame([(1, 1), (1, 3)], "survey_id long, export_id long")
    exports = scan_exports(spark, folder, expected)
    assert to_multiset(exports) == to_multiset([(1, 1, "{}"), (1, 2, ""), (1, 3, None)])


def test_scan_exports_limits_partitions_and_keeps_file_listing_out_of_plan(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    texts = {key: "x" * (key % 5) for key in range(100 * cores)}
    folder = write_landing_files(
        tmp_path,
        {f"{key % 7}/survey_id=1,export_id={key}": texts[key] for key in texts},
    )
    exports = scan_exports(spark, folder)
    assert to_multiset(exports) == to_multiset(
        (1, key, text) for key, text in texts.items()
    )
    assert not any("export_id=" in name for name in exports.inputFiles())
    assert exports.rdd.getNumPartitions() == cores


def test_large_folder_is_partitioned_into_contiguous_file_ranges(spark, tmp_path):
    folder = write_landing_files(
        tmp_path, {f"{index:04}.json": str(index) for index in range(1000)}
    )
    texts = read_whole_files(spark, folder).texts.withColumn(
        "task", F.spark_partition_id()
    )
    rows = sorted(texts.collect())
    assert [row.content for row in rows] == [str(index) for index in range(1000)]
    partition_runs = [
        partition_id for partition_id, _ in groupby(row.task for row in rows)
    ]
    assert len(partition_runs) <= 10 and len(set(partition_runs)) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_missing_exports_are_found_without_broadcasting_file_listing(spark, tmp_path):
    folder = write_landing_files(tmp_path, {"survey_id=1,export_id=1.json": "{}"})
    expected = spark.createDataFrame([(1, 1), (1, 2)], "survey_id long, export_id long")
    exports = scan_exports(spark, folder, expected)
    assert to_multiset(exports) == to_multiset([(1, 1, "{}"), (1, 2, None)])
    assert "BroadcastExchange" not in get_physical_plan(exports)


def test_folder_and_glob_return_same_files_and_skip_hidden_files(spark, tmp_path):
    visible = {"a/b/c/deep.gz": "é", "_key=1/none": "", "50% off_.json": "\n"}
    hidden = [
        "_SUCCESS",
        "a/.staged",
        "_temporary/part",
        ".trash/part",
        "a/part._COPYING_",
    ]
    folder = write_landing_files(
        tmp_path / "pull", visible | dict.fromkeys(hidden, "hidden")
    )
    for input_path in (folder, f"{folder}/", f"{tmp_path}/pul*"):
        paths, texts = read_whole_files(spark, input_path)
        assert to_multiset(texts) == to_multiset(
            (f"file:{folder}/{name}", text) for name, text in visible.items()
        )
        assert to_multiset(paths) == to_multiset(texts, "file")


def make_complete_listings():
    """Build API replies with one listed survey and an empty final page for every listing."""
    survey_by_resource = {
        name: None for name in ("dashboards", "unused_styles", "contacts")
    }
    survey_by_resource |= {"invitations": 7, "responses": 7}
    return [
        page(1, "surveys", {"id": 7}, {"id": None}, listing_id=1, page_num=1),
        page(2, "surveys", listing_id=1, page_num=2),
        page(3, "survey_list"),
        *[
            page(reply_id, name, listing_id=reply_id, page_num=1, survey_id=survey_id)
            for reply_id, (name, survey_id) in enumerate(survey_by_resource.items(), 4)
        ],
    ]


def test_pull_gate_distinguishes_absent_from_broken_listings(spark, data, out):
    replies = [
        row
        for row in make_complete_listings()
        if row["resource"] not in ("contacts", "invitations")
    ]
    replies += [
        make_reply(20, "survey_list", None, 500),
        page(21, "dashboards", {"id": 1}, listing_id=21, page_num=1),
        page(22, "contacts"),
        page(23, "invitations", listing_id=23, page_num=1, survey_id=404),
        make_reply(24, "surveys", None, 500, listing_id=1, page_num=2),
    ]
    assert to_multiset(
        pull_gate(spark, data(api_replies=replies * 2), output_dir=out)
    ) == to_multiset(
        [
            ("surveys", None, "complete", []),
            ("unused_styles", None, "complete", []),
            ("responses", 7, "complete", []),
            ("invitations", 7, "absent", ["content_retention"]),
            ("dashboards", None, "broken", ["content_retention"]),
            ("contacts", None, "broken", ["admin_status_report", "least_privilege"]),
            ("survey_list", None, "broken", ["email_leak_audit"]),
        ]
    )
    assert figures(out)["pull_again"] == 4


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        ("admin_status_report", "contacts"),
        ("least_privilege", "contacts"),
        ("content_retention", "invitations"),
        ("email_leak_audit", "survey_list"),
        ("response_bulk_delete", "responses"),
    ],
)
def test_strict_job_fails_only_when_required_listing_is_absent(
    spark, data, out, job, needed
):
    replies = [
        *make_complete_listings(),
        make_reply(30, "contact_roles", None, 500, contact_id="ann"),
    ]
    incomplete_dir = data(
        api_replies=[row for row in replies if row["resource"] != needed]
    )
    with pytest.raises(IncompleteInputError, match=f"{needed}.*absent"):
        load_jobs()[job](spark, incomplete_dir, strict=True, output_dir=out)
    assert not Path(out).exists()
    load_jobs()[job](spark, data(api_replies=replies), strict=True, output_dir=out)


def test_reply_quarantine_writes_each_reply_once_with_its_body(spark, messy_dir, out):
    reply_quarantine(spark, messy_dir, output_dir=out)
    for verdict, usable in [("passed", True), ("quarantined", False)]:
        partition_df = spark.read.parquet(
            str(get_run_output_path(out, f"replies/verdict={verdict}"))
        )
        expected_sql = f"""
            SELECT reply_id, resource, body FROM parsed_replies WHERE usable = {usable}
            AND resource NOT IN ('bulk_delete', 'role_update', 'group_member')"""
        assert to_multiset(partition_df, "reply_id", "resource", "body") == to_multiset(
            query_rows(messy_dir, expected_sql)
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [(response_page_upsert, "responses"), (contact_page_upsert, "credentials")],
)
def test_upsert_is_published_and_idempotent(spark, messy_dir, out, job, table):
    merged = job(spark, messy_dir, output_dir=out)
    assert set(values(merged, "action")) == {"kept", "updated", "inserted"}
    published = load_table(spark, out, table)
    assert published.columns == TABLES[table].names
    assert to_multiset(published, *merged.columns[:-1]) == to_multiset(
        merged.drop("action")
    )
    assert to_multiset(job(spark, out, preview=True)) == to_multiset(
        merged.withColumn("action", F.lit("kept"))
    )


def test_merge_scales_partition_count_to_bound_partition_size(spark, data, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    updates = [
        {"response_id": key, "last_edit": at("2024-01-01")} for key in range(1000, 3000)
    ]
    target_df = load_table(
        spark, data(responses=[(key,) for key in range(2000)]), "responses"
    )
    source_df = load_table(spark, data(responses=updates), "responses")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = merge_responses(
            target_df, source_df.select("response_id", "survey_id", "last_edit")
        )
        assert max(to_multiset(merged.select(F.spark_partition_id())).values()) <= 100
        assert to_multiset(merged, "response_id", "action") == to_multiset(
            (key, ("kept", "updated", "inserted")[key // 1000]) for key in range(3000)
        )
