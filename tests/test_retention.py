"""Test response and content retention: cutoff boundaries, published tables and idempotency."""

import json
from pathlib import Path

import pytest

from stewardry.errors import IncompleteInputError
from stewardry.plans.content.jobs import content_purge, content_retention
from stewardry.plans.retention.jobs import (
    delete_batches,
    response_bulk_delete,
    response_retention,
    retention_undo,
    soft_delete_purge,
)
from stewardry.plans.retention.reports import retention_cutoff_sweep
from stewardry.sources.tables import load_table
from tests.support import (
    at,
    to_multiset,
    figures,
    read_json_lines,
    page,
    read_pending_requests,
    make_reply,
    values,
)

OLD = at("2020-01-01")
NEW = at("2024-02-01")
NOW = at("2024-06-01")


@pytest.fixture
def responses_dir(data):
    return data(
        responses=[
            (1, 10, "ann", OLD, at("2022-12-31T23:59:59.999999"), None, None),
            (2, 10, None, OLD, OLD, False, None),
            (3, 10, None, OLD, at("2023-01-01"), False, None),
            (4, 20, None, OLD, OLD, True, at("2021-02-01")),
            (5, 20, None, OLD, None, None, None),
            (6, 20, None, OLD, OLD, False, None),
            (7, None, None, OLD, OLD, False, None),
        ],
        response_answers=[
            (100, 1, 10, "q", "a", None),
            (101, 1, 10, "q", "b", False),
            (102, 3, 10, "q", "c", None),
            (103, 4, 20, "q", "d", False),
            (104, 99, 20, "q", "e", False),
        ],
    )


def test_retention_soft_deletes_expired_responses_and_only_their_answers(
    spark, responses_dir, out
):
    response_retention(spark, responses_dir, output_dir=out)
    responses_df = load_table(spark, out, "responses")
    assert to_multiset(
        responses_df, "response_id", "deleted", "deleted_date"
    ) == to_multiset(
        [
            *[(key, True, NOW) for key in (1, 2, 6, 7)],
            (3, False, None),
            (4, True, at("2021-02-01")),
            (5, None, None),
        ]
    )
    assert to_multiset(
        load_table(spark, out, "response_answers"), "answer", "deleted"
    ) == to_multiset(
        [("a", True), ("b", True), ("c", None), ("d", False), ("e", False)]
    )
    assert figures(out)["responses_changed"] == 4


def test_retention_is_idempotent(spark, messy_dir, out):
    response_retention(spark, messy_dir, output_dir=out)
    first_run_tables = [
        to_multiset(load_table(spark, out, name))
        for name in ("responses", "response_answers")
    ]
    rerun_df = response_retention(spark, out, output_dir=out, run_time=at("2025-01-01"))
    assert rerun_df.filter("expired OR answers_flagged > 0").isEmpty()
    assert [
        to_multiset(load_table(spark, out, name))
        for name in ("responses", "response_answers")
    ] == first_run_tables


def test_cutoff_respects_timezone_offset(spark, responses_dir):
    result_df = response_retention(
        spark, responses_dir, cutoff=at("2023-01-01T00:30+01:00"), preview=True
    )
    assert values(result_df.filter("expired"), "response_id") == [2, 6, 7]


def test_undo_reverts_one_run_and_preserves_earlier_deletions(
    spark, responses_dir, out
):
    response_retention(spark, responses_dir, output_dir=out)
    restored_df = retention_undo(spark, out, stamp=NOW, output_dir=out)
    assert to_multiset(restored_df, "response_id", "answers_restored") == to_multiset(
        [(1, 2), (2, 0), (6, 0), (7, 0)]
    )
    assert values(
        load_table(spark, out, "responses").filter(
            "deleted OR deleted_date IS NOT NULL"
        ),
        "response_id",
    ) == [4]
    assert values(load_table(spark, out, "response_answers"), "deleted") == [
        None,
        False,
        False,
        False,
        False,
    ]
    assert retention_undo(spark, out, stamp=NOW, preview=True).isEmpty()


def test_purge_respects_grace_period_and_cascades_to_children(spark, data, out):
    def make_deleted_survey(object_id, deleted_date):
        return {
            "object_id": object_id,
            "kind": "survey",
            "deleted": True,
            "deleted_date": deleted_date,
        }

    data_dir = data(
        content_objects=[
            make_deleted_survey(10, OLD),
            make_deleted_survey(20, at("2024-05-22")),
            make_deleted_survey(30, None),
        ],
        responses=[
            (1, 10),
            (2, 20),
            (3, 30, None, None, None, True, at("2024-05-21")),
            (10, 30),
        ],
        response_answers=[(100, 1), (101, 2), (102, 3), (103, None)],
    )
    purged_df = soft_delete_purge(spark, data_dir, grace_days=10, output_dir=out)
    assert to_multiset(purged_df) == to_multiset(
        [
            ("survey", 10, "due", 1),
            ("response", 1, "parent", 1),
            ("response", 3, "due", 1),
        ]
    )
    assert values(load_table(spark, out, "content_objects"), "object_id") == [20, 30]
    assert values(load_table(spark, out, "responses"), "response_id") == [2, 10]
    assert values(load_table(spark, out, "response_answers"), "answer_id") == [101, 103]
    assert soft_delete_purge(spark, out, grace_days=10, preview=True).isEmpty()


def test_delete_batches_queues_requests_and_reports_responses_without_survey(
    spark, responses_dir, out
):
    delete_batches(spark, responses_dir, batch_size=1, output_dir=out)
    assert read_pending_requests(out, "method", "path", "body") == [
        (
            "POST",
            f"/api/v1/surveys/{survey_id}/responses/bulk-delete",
            f'{{"survey_id":"{survey_id}","response_ids":[{response_id}]}}',
        )
        for survey_id, response_id in [(10, 1), (10, 2), (20, 6)]
    ]
    assert figures(out)["without_survey"] == 1


def test_cutoff_sweep_includes_every_requested_month(spark, responses_dir):
    sweep_df = retention_cutoff_sweep(
        spark,
        responses_dir,
        first_month=at("2019-12-15").date(),
        last_month=at("2020-02-01").date(),
    )
    assert to_multiset(
        sweep_df.selectExpr("month(cutoff)", "expired_responses")
    ) == to_multiset([(12, 0), (1, 0), (2, 3)])


def listed(key, last_edit="2020-01-01T00:00:00Z"):
    return {"id": key, "last_edit": last_edit}


COMPLETE_LISTINGS = [
    page(1, "surveys", {"id": 7}, listing_id=1, page_num=1),
    page(2, "surveys", listing_id=1, page_num=2),
    make_reply(3, "responses", None, 500, survey_id=7, listing_id=2, page_num=1),
    page(
        4,
        "responses",
        listed(9000),
        listed(2),
        listed(2, "2024-01-01T00:00:00"),
        listed(3, "never"),
        survey_id=7,
        listing_id=2,
        page_num=1,
    ),
    page(5, "responses", survey_id=7, listing_id=2, page_num=2),
]


def test_strict_bulk_delete_accepts_successfully_retried_page(spark, data, out):
    response_bulk_delete(
        spark, data(api_replies=COMPLETE_LISTINGS * 2), strict=True, output_dir=out
    )
    assert [row["body"] for row in read_json_lines(f"{out}/outbox")] == [
        '{"survey_id":"7","response_ids":[2,9000]}'
    ]
    assert (
        figures(out).items()
        >= {
            "surveys": 1,
            "responses": 3,
            "old_responses": 2,
            "quarantine": 1,
        }.items()
    )


@pytest.mark.parametrize(
    "lost", [{4}, {3, 4}, {5}], ids=["failed page", "absent page", "not closed"]
)
def test_strict_bulk_delete_rejects_incomplete_input_before_writing(
    spark, data, out, lost
):
    data_dir = data(
        api_replies=[row for row in COMPLETE_LISTINGS if row["reply_id"] not in lost]
    )
    with pytest.raises(IncompleteInputError):
        response_bulk_delete(spark, data_dir, strict=True, output_dir=out)
    assert not Path(out).exists()


def test_bulk_delete_splits_requests_by_max_ids(spark, data):
    requests_df = response_bulk_delete(
        spark, data(api_replies=COMPLETE_LISTINGS * 2), max_ids=1, preview=True
    )
    assert values(requests_df, "body") == [
        f'{{"survey_id":"7","response_ids":[{response_id}]}}'
        for response_id in (2, 9000)
    ]


def test_bulk_delete_builds_one_request_per_survey_regardless_of_size(
    spark, large_data_plans, data
):
    ids = list(range(-9000, 900_000, 300))
    pages = [
        page(10 + n, "responses", *map(listed, ids[n::300]), survey_id=7)
        for n in range(300)
    ]
    requests_df = response_bulk_delete(
        spark, data(api_replies=COMPLETE_LISTINGS[:2] + pages), preview=True
    )
    assert [
        json.loads(body)["response_ids"] for body in values(requests_df, "body")
    ] == [ids]


def test_json_encoded_string_is_not_parsed_as_an_item(spark, data):
    item = {"id": 5, "modified_date": "2020-01-01T00:00:00"}
    entries = [json.dumps(item), [item], {**item, "id": 6, "name": 'say "hi" \\'}]
    unicode_escaped_body = json.dumps({"items": entries[:1]}).replace('\\"', "\\u0022")
    data_dir = data(
        api_replies=[
            page(1, "dashboards", *entries),
            make_reply(2, "dashboards", unicode_escaped_body),
        ]
    )
    assert values(content_retention(spark, data_dir, preview=True), "object_id") == [6]


def test_content_retention_queues_only_selected_kinds_in_step_order(spark, data, out):
    expired_timestamp = "2020-01-01T00:00:00"
    data_dir = data(
        api_replies=[
            page(1, "surveys", {"id": 7, "created_date": expired_timestamp}),
            page(
                2, "invitations", {"id": 8, "last_sent": expired_timestamp}, survey_id=7
            ),
            page(
                3,
                "invitations",
                {"id": 9, "last_sent": expired_timestamp},
                survey_id=404,
            ),
            page(4, "dashboards", {"id": 10, "modified_date": expired_timestamp}),
        ]
    )
    content_retention(
        spark, data_dir, kinds=["survey", "invitation", "style"], output_dir=out
    )
    assert read_pending_requests(out, "step", "method", "path") == [
        (1, "DELETE", "/api/v1/surveys/7/invitations/8"),
        (3, "DELETE", "/api/v1/surveys/7"),
    ]
    assert figures(out)["items"] == {"invitation": 1, "survey": 1, "style": 0}


def test_content_purge_rejects_unknown_kind(spark, data):
    with pytest.raises(ValueError, match="surveys"):
        content_purge(spark, data(), kinds=["surveys"])


def test_content_purge_retains_ineligible_and_ambiguous_objects(spark, data, out):
    style = {"kind": "style", "created_date": OLD, "in_use": False, "is_editable": True}
    purged_rows = [
        {"kind": "invitation", "last_sent": OLD},
        {"kind": "report", "report_type": "Dashboard", "modified_date": OLD},
        {**style, "name": "Blue"},
        {**style, "name": None},
    ]
    retained_rows = [
        {"kind": "survey", "created_date": OLD},
        {"kind": "survey", "created_date": NEW},
        {"kind": "invitation", "created_date": OLD},
        {"kind": "invitation", "last_sent": at("2023-06-24")},
        {"kind": "report", "report_type": "Other", "modified_date": OLD},
        {**style, "name": "default"},
        {**style, "in_use": None},
        {**style, "is_editable": None},
    ]
    data_dir = data(
        content_objects=[
            {"object_id": key, **row}
            for key, row in enumerate(retained_rows + purged_rows)
        ]
    )
    content_purge(spark, data_dir, output_dir=out)
    remaining_df = load_table(spark, out, "content_objects")
    assert values(remaining_df, "object_id") == list(range(len(retained_rows)))
    assert to_multiset(
        remaining_df.filter("deleted"), "object_id", "deleted_date"
    ) == to_multiset([(0, NOW)])
    assert set(values(content_purge(spark, out, preview=True), "action")) == {"keep"}
