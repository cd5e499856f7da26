"""Tests for email leak scans, campaigns and device captures. All email addresses are fictitious."""

import json
import re

import pytest

from stewardry.functions.text import EMAIL_PATTERN
from stewardry.operators import captures
from stewardry.plans.devices.jobs import device_capture_overlay, response_export
from stewardry.plans.invitations.jobs import invalid_recipients, invitation_campaigns
from stewardry.plans.invitations.reports import recipient_batches
from stewardry.plans.leaks.jobs import email_leak_audit
from stewardry.plans.leaks.reports import (
    decoded_email_scan,
    find_emails,
    survey_text_search,
)
from stewardry.sources.tables import load_table
from tests.support import (
    query_rows,
    at,
    to_multiset,
    figures,
    read_json_lines,
    page,
    read_pending_requests,
    make_reply,
    get_run_output_path,
)


def export(export_id, content, survey_id=1):
    return (export_id, survey_id, "en-US", at("2024-01-01"), content)


@pytest.mark.parametrize("pattern", [EMAIL_PATTERN, r"(\w)\1+", "^.", "[😀é]+"])
def test_match_positions_use_code_points(spark, messy_dir, pattern):
    expected = [
        (export_id, match_no, match.start() + 1, match[0])
        for export_id, content in query_rows(
            messy_dir, "SELECT export_id, content FROM survey_exports"
        )
        for match_no, match in enumerate(
            re.finditer(pattern, content or "", re.ASCII), start=1
        )
    ]
    matches_df = find_emails(spark, messy_dir, pattern=pattern)
    assert to_multiset(
        matches_df, "export_id", "match_no", "start_pos", "email"
    ) == to_multiset(expected)


def test_audit_links_leaking_surveys_and_tolerates_missing_export(spark, data, out):
    input_dir = data(
        api_replies=[
            page(
                1,
                "survey_list",
                *[{"id": key, "list_item_type": "survey"} for key in (1, 2, 3)],
            )
        ],
        survey_exports=[
            export(1, "a@x.org, A@x.org."),
            export(2, "old@x.org", 2),
            export(3, None, 2),
        ],
    )
    audit_df = email_leak_audit(
        spark, input_dir, server="https://example.org/", output_dir=out
    )
    assert to_multiset(audit_df) == to_multiset(
        [
            (1, 1, 2, ["a@x.org", "A@x.org"], "https://example.org/admin/surveys/1"),
            (2, 3, 0, [], None),
            (3, None, 0, [], None),
        ]
    )
    assert figures(out)["without_export"] == 1


def test_decoding_finds_escaped_emails_and_corrects_raw_matches(spark, data):
    input_dir = data(
        survey_exports=[
            export(
                1, r'{"k@x.org": ["Hi\nbob@x.org", "eve\u0040x.org", "not", "@x.org"]}'
            )
        ]
    )
    assert dict(
        decoded_email_scan(spark, input_dir).select("email", "found_in").collect()
    ) == {
        "k@x.org": "both",
        "nbob@x.org": "raw_only",
        "bob@x.org": "decoded_only",
        "eve@x.org": "decoded_only",
    }


def test_search_counts_non_overlapping_matches_of_custom_terms(spark, data):
    matches_df = survey_text_search(
        spark,
        data(survey_exports=[export(1, "😀aAAaa a.c abc")]),
        terms=["aa", "A.c", "aa", "z"],
    )
    assert to_multiset(matches_df, "term", "hits", "first_pos") == to_multiset(
        [("aa", 2, 2), ("A.c", 1, 8)]
    )


def test_campaign_generates_four_ordered_requests(spark, data, out):
    input_dir = data(
        campaigns=[
            {
                "campaign_key": 1,
                "survey_id": 30,
                "allow_opt_out": False,
                "recipients": ['é"\n/', None],
            },
            {"campaign_key": 2},
        ]
    )
    invitation_campaigns(
        spark, input_dir, run_time=at("2024-06-01T01:02:03.456"), output_dir=out
    )
    create, message, recipients, schedule = sorted(
        read_json_lines(f"{out}/outbox"), key=lambda row: row["step"]
    )
    assert (create["method"], create["path"]) == (
        "POST",
        "/api/v1/surveys/30/invitations",
    )
    assert create["body"] == (
        '{"name":null,"invitation_type":"Email","created_by":"","status":"","allow_opt_out":false,'
        '"allow_auto_login":true,"invitation_link_expiration_in_hours":168,'
        '"company_profile_id":1000,"message_source_invitation_id":null}'
    )
    assert (message["method"], message["path"]) == (
        "PUT",
        create["path"] + "/{id}/message",
    )
    assert (
        recipients["body"]
        == r'[{"value":"é\"\n/","type":"Email"},{"value":null,"type":"Email"}]'
    )
    assert schedule["body"] == '{"scheduled_date":"2024-06-01T01:02:03.456Z"}'
    assert figures(out)["without_survey"] == 1


def test_later_rerun_does_not_duplicate_campaign_requests(spark, data, out):
    input_dir = data(campaigns=[(1, 30)])
    for run_time in (at("2024-06-01"), at("2024-06-02")):
        invitation_campaigns(spark, input_dir, run_time=run_time, output_dir=out)
    assert read_pending_requests(out, "step") == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("size", [1, 7, 2**31 - 1])
def test_batches_concatenate_to_original_recipient_list(spark, messy_dir, size):
    recipients_by_campaign = {}
    for row in (
        recipient_batches(spark, messy_dir, batch_size=size)
        .orderBy("batch_no")
        .collect()
    ):
        batch = [entry["value"] for entry in json.loads(row.body)]
        assert 0 < len(batch) == row.recipient_count <= size
        recipients_by_campaign.setdefault(row.campaign_key, []).extend(batch)
    assert to_multiset(recipients_by_campaign.items()) == to_multiset(
        query_rows(
            messy_dir,
            "SELECT campaign_key, recipients FROM campaigns WHERE len(recipients) > 0",
        )
    )


def test_rejects_zero_batch_size(spark, data):
    with pytest.raises(ValueError, match="at least 1"):
        recipient_batches(spark, data(), batch_size=0)


def test_warns_unless_recipient_status_is_exactly_valid(spark, data, out):
    validation_results = [
        {"email": "a@x.org", "status": "Valid"},
        {"email": "100%@x.org", "status": "valid"},
        {},
    ]
    input_dir = data(
        api_replies=[make_reply(1, "recipient_results", validation_results)] * 2
        + [make_reply(2, "recipient_results", json.dumps(validation_results)[:-1])]
    )
    assert to_multiset(
        invalid_recipients(spark, input_dir, output_dir=out), "entry_pos", "warning"
    ) == to_multiset(
        [(2, "Warning: 100%@x.org was not valid."), (3, "Warning:  was not valid.")]
    )
    assert figures(out)["quarantine"] == 1


@pytest.mark.parametrize("listed_questions", [100, 0])
def test_only_non_empty_captures_overwrite_answers(
    spark, large_data_plans, data, out, monkeypatch, listed_questions
):
    monkeypatch.setattr(captures, "MAX_LISTED_QUESTIONS", listed_questions)
    cases = [
        (None, "UA", "UA", True),
        ("ua", "UA", "UA", True),
        ("UA", "UA", "UA", False),
        ("x", " ", " ", True),
        ("x", "", "x", False),
        ("x", None, "x", False),
    ]
    input_dir = data(
        response_answers=[(key, key, 1, "q", case[0]) for key, case in enumerate(cases)]
        + [(9, 0, 1, None, "y")],
        device_captures=[
            (key, key, "q", case[1], at("2024-01-01")) for key, case in enumerate(cases)
        ],
    )
    expected = [(key, *case[2:]) for key, case in enumerate(cases)] + [(9, "y", False)]
    assert to_multiset(
        device_capture_overlay(spark, input_dir, output_dir=out)
    ) == to_multiset(expected)
    before_df, after_df = (
        load_table(spark, path, "response_answers") for path in (input_dir, out)
    )
    assert to_multiset(after_df, "answer_id", "answer") == to_multiset(
        row[:2] for row in expected
    )
    assert to_multiset(after_df.drop("answer")) == to_multiset(before_df.drop("answer"))
    assert device_capture_overlay(spark, out, preview=True).filter("changed").isEmpty()


def test_export_writes_explicit_nulls_and_preserves_microseconds(spark, data, out):
    input_dir = data(
        responses=[{"response_id": 1, "last_edit": at("2024-01-01T00:00:00.000001")}],
        response_answers=[
            (6, 1, None, "a", None),
            (5, 1, None, "b", ""),
            (7, 1, None, "c", "gone", True),
        ],
    )
    response_export(spark, input_dir, output_dir=out)
    assert read_json_lines(get_run_output_path(out, "records")) == [
        {
            "response_id": 1,
            "survey_id": None,
            "unique_identifier": None,
            "last_edit": "2024-01-01T00:00:00.000001",
            "answers": [
                {"question": "b", "answer": ""},
                {"question": "a", "answer": None},
            ],
        }
    ]


def test_export_preserves_duplicates_and_does_not_join_on_null_keys(
    spark, large_data_plans, data
):
    answer = (1, 1, None, "q", "default")
    captured_at = at("2024-01-01")
    input_dir = data(
        responses=[(1,), (1,), (2,), (None,)],
        response_answers=[
            answer,
            answer,
            (2, 1, None, None, "kept"),
            (3, None, None, "q", "lost"),
        ],
        device_captures=[
            *[(1, 1, "q", "seen", captured_at)] * 2,
            (2, 1, "q", "", captured_at),
            (3, 1, None, "no question", captured_at),
            (4, None, "q", "no response", captured_at),
        ],
    )
    record = (1, [("q", "seen"), ("q", "seen"), (None, "kept")])
    export_df = response_export(spark, input_dir)
    assert to_multiset(export_df, "response_id", "answers") == to_multiset(
        [record, record, (2, []), (None, [])]
    )


def test_split_response_parts_concatenate_to_full_record(
    spark, large_data_plans, messy_dir
):
    answers_by_response = {}
    for row in (
        response_export(spark, messy_dir, max_answers=9).orderBy("part").collect()
    ):
        assert len(answers_by_response.setdefault(row.response_id, [])) == 9 * (
            row.part - 1
        )
        answers_by_response[row.response_id] += row.answers
    assert to_multiset(answers_by_response.items()) == to_multiset(
        response_export(spark, messy_dir), "response_id", "answers"
    )


def test_large_response_is_not_split_by_default(spark, large_data_plans, data):
    answers = [(key, 1, None, "q", str(key)) for key in range(2000)]
    export_df = response_export(
        spark, data(responses=[(1,), (2,)], response_answers=answers[::-1])
    )
    assert "part" not in export_df.columns
    assert to_multiset(export_df, "response_id", "answers") == to_multiset(
        [(1, [a[3:] for a in answers]), (2, [])]
    )
