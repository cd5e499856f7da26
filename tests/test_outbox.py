"""Tests for pending outbox requests across multiple runs. All accounts are fictitious."""

import json

import pytest

from stewardry.plans.access.jobs import least_privilege, role_group
from stewardry.plans.operations.recovery import outbox_replan, outbox_resume
from stewardry.plans.operations.steps import write_outbox
from stewardry.plans.retention.jobs import delete_batches
from stewardry.sinks.outbox import read_outbox
from stewardry.snapshots import Draft
from tests.support import (
    at,
    to_multiset,
    read_part_files,
    read_json_lines,
    page,
    read_pending_requests,
    make_reply,
)

OLD, NEW = at("2020-01-01"), at("2024-05-30")


def old_responses(*ids):
    return [(key, 10, None, None, OLD) for key in ids]


def read_pending_ids(output_dir):
    return [
        json.loads(body)["response_ids"]
        for (body,) in read_pending_requests(output_dir, "body")
    ]


def test_role_group_uses_latest_members_and_is_idempotent(spark, data, out):
    role_group(spark, data(), group_name="Other", output_dir=out)
    for usernames in ("a", "ab", "a", "a"):
        role_group(
            spark,
            data(identity_roles=[(name, 2) for name in usernames]),
            output_dir=out,
        )
        put_requests = (
            read_outbox(spark, f"{out}/outbox").filter("method = 'PUT'").collect()
        )
        members = [
            (row.entity_key, json.loads(read_part_files(row.body_folder)))
            for row in put_requests
        ]
        assert sorted(members) == [("AllContactAdmins", list(usernames)), ("Other", [])]
    assert read_pending_requests(out, "plan", "method") == [
        (1, "POST"),
        (1, "PUT"),
        (2, "POST"),
        (4, "PUT"),
    ]
    assert len(read_json_lines(f"{out}/outbox")) == 6


def test_rebatching_replaces_previous_batches_atomically(spark, data, out, monkeypatch):
    delete_batches(
        spark, data(responses=old_responses(2, 3, 4, 5)), batch_size=2, output_dir=out
    )
    updated_dir = data(responses=old_responses(1, 2, 3, 4, 5))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Draft, "commit")
        delete_batches(spark, updated_dir, batch_size=2, output_dir=out)
    assert read_pending_ids(out) == [[2, 3], [4, 5]]
    delete_batches(spark, updated_dir, batch_size=2, output_dir=out)
    assert read_pending_ids(out) == [[1, 2], [3, 4], [5]]


def test_demotion_is_requeued_when_contact_becomes_inactive_again(spark, data, out):
    contacts = [page(1, "contacts", {"id": "ann"}, {"id": "bob"})]
    inactive_dir = data(api_replies=contacts)
    active_dir = data(
        api_replies=contacts, credentials=[{"created_by": "ann", "created": NEW}]
    )
    for input_dir, ann_requests in [
        (inactive_dir, [("ann", 1)]),
        (active_dir, []),
        (inactive_dir, [("ann", 3)]),
    ]:
        least_privilege(spark, input_dir, output_dir=out)
        assert read_pending_requests(out, "entity_key", "plan") == [
            *ann_requests,
            ("bob", 1),
        ]


def test_writing_one_content_kind_leaves_other_kinds_pending(spark, data, out):
    old_content = {"parent_id": 1, "created_date": OLD, "last_sent": OLD}
    kinds = {1: "survey", 2: "invitation"}
    input_dir = data(
        content_objects=[
            {"object_id": key, "kind": kinds[key], **old_content} for key in kinds
        ]
    )
    for kind in kinds.values():
        write_outbox(spark, input_dir, kinds=[kind], output_dir=out)
    assert read_pending_requests(out, "entity_key") == [("1",), ("2",)]
    write_outbox(spark, input_dir, kinds=["survey"], cutoff=OLD, output_dir=out)
    assert read_pending_requests(out, "entity_key") == [("2",)]


def test_resume_result_is_independent_of_existing_output(spark, data, out):
    def make_responses_page(reply_id, survey_id):
        item = {"id": reply_id, "last_edit": "2020-01-01T00:00:00"}
        return page(reply_id, "responses", item, survey_id=survey_id)

    replies = [
        page(1, "surveys", {"id": 7}, {"id": 8}),
        make_responses_page(2, 7),
        make_responses_page(3, 8),
    ]
    assert outbox_resume(spark, data(api_replies=replies), output_dir=out).count() == 2
    updated_dir = data(
        api_replies=[
            *replies,
            make_responses_page(4, 7),
            make_reply(5, "bulk_delete", survey_id=7),
        ]
    )
    expected = to_multiset(
        [("bulk_delete", "8", "/api/v1/surveys/8/responses/bulk-delete", 0, None)]
    )
    assert to_multiset(outbox_resume(spark, updated_dir, output_dir=out)) == expected
    assert to_multiset(outbox_resume(spark, updated_dir)) == expected
    assert read_pending_requests(out, "entity_key", outbox="retry") == [("8",)]


def test_edge_case_receipts_count_the_same_for_new_plan_and_existing_outbox(
    spark, data, out
):
    names = ["ann", "Bob", "bob", "cy", "", None]
    null_status_reply = make_reply(3, "role_update", status=None, contact_id="ANN ")
    replies = [
        *[page(1, "contacts", *[{"id": name} for name in names])] * 2,
        make_reply(2, "role_update", status=500, contact_id="ann"),
        *[null_status_reply] * 2,
        make_reply(4, "role_update", status=204, contact_id="cy"),
        make_reply(5, "role_update", status=500, contact_id="cy"),
        make_reply(6, "role_update", contact_id=None),
        make_reply(7, "bulk_delete", survey_id=None),
    ]
    input_dir = data(api_replies=replies)
    for outbox_dir in (None, f"{out}/outbox"):
        pending_df = outbox_resume(
            spark, input_dir, outbox_dir=outbox_dir, output_dir=out
        )
        assert to_multiset(
            pending_df, "entity_key", "attempts", "last_status"
        ) == to_multiset([("ann", 2, None), ("bob", 0, None)])


def test_resume_supersedes_deletions_and_demotions_with_single_plan(spark, data, out):
    initial_dir = data(
        responses=old_responses(1, 2), api_replies=[page(1, "contacts", {"id": "ann"})]
    )
    delete_batches(spark, initial_dir, batch_size=1, output_dir=out)
    least_privilege(spark, initial_dir, output_dir=out)
    items = [{"id": key, "last_edit": "2020-01-01T00:00:00"} for key in (1, 2)]
    replies = [
        page(1, "surveys", {"id": 10}),
        page(2, "responses", *items, survey_id=10),
        page(3, "contacts", {"id": "bob"}),
        make_reply(4, "bulk_delete", survey_id=10),
    ]
    outbox_resume(spark, data(api_replies=replies), output_dir=out)
    assert read_pending_requests(out, "entity_key", outbox="retry") == [("bob",)]
    assert read_pending_requests(out, "entity_key", "plan") == [("10", 3), ("bob", 3)]


def test_replan_reports_each_change_type(spark, data, out):
    between_cutoffs = [
        (3, 20, None, None, at("2023-01-01")),
        (4, 30, None, None, at("2023-06-23")),
    ]
    ineligible = [
        (5, 40, None, None, at("2023-06-24")),
        (6, None, None, None, OLD),
        (7, 10),
    ]
    input_dir = data(
        responses=[
            *old_responses(1),
            (2, 20, None, None, OLD),
            *between_cutoffs,
            *ineligible,
        ]
    )
    assert to_multiset(outbox_replan(spark, input_dir, output_dir=out)) == to_multiset(
        [
            *[(1, survey_id, "new", 1, 1) for survey_id in (10, 20)],
            *[(run_no, 10, "unchanged", 1, 1) for run_no in (2, 3, 4)],
            (2, 20, "replaced", 1, 2),
            (2, 30, "new", 1, 1),
            (3, 20, "replaced", 1, 1),
            (3, 30, "withdrawn", 0, 0),
            (4, 20, "unchanged", 1, 1),
        ]
    )
    assert max(row["plan"] for row in read_json_lines(f"{out}/outbox")) == 3
