"""Test reports and individual steps against hand-computed results on a small synthetic dataset.

The tables contain nulls, duplicate rows, and rows dated exactly at each cutoff.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stewardry.catalog import load_jobs
from stewardry.sources.tables import load_table
from tests.support import at, to_multiset, page, make_reply, write_tables

OLD = at("2020-01-01")
NEW = at("2024-05-30")
NOW = at("2024-06-01")
AT_RESPONSE_CUTOFF = at("2023-01-01")
AT_CONTENT_CUTOFF = at("2023-06-24")
AT_LOGIN_CUTOFF = at("2023-12-16")
AT_WORK_CUTOFF = at("2024-01-01")
AT_REBUILD_CUTOFF = at("2024-05-23")
LONG_AGO = "2020-01-01T02:00:00+02:00"


def content(object_id, kind, created_by=None, created_date=None, **columns):
    base_columns = {"object_id": object_id, "kind": kind}
    return {
        **base_columns,
        "created_by": created_by,
        "created_date": created_date,
        **columns,
    }


TABLES = {
    "credentials": [
        ("admin",),
        ("Ann", " ANN@example.org"),
        ("ann ", "ann@example.org"),
        ("bob", "bob@example.org", None, None, None, None, None, "cy"),
        ("bob", "bob@example.org", None, None, None, None, None, "cy"),
        ("cy", ""),
        ("CORP\\dee", "dee@example.org"),
        ("CORP\\ann", "ann@example.org"),
        (None, "ann@example.org"),
    ],
    "identity_roles": [
        ("admin", 1),
        ("ann", 3),
        ("BOB", 3),
        ("bob", 3),
        ("bob", 5),
        ("cy", 6),
        ("cy", 99),
        ("corp\\Dee", 2),
        ("", 7),
        (None, 1),
    ],
    "login_activity": [
        ("ann", AT_REBUILD_CUTOFF),
        ("bob", AT_LOGIN_CUTOFF),
        ("cy", NEW),
        ("cy", NEW),
        ("OLD\\zed", None),
        (None, NEW),
    ],
    "content_objects": [
        content(
            1, "survey", "bob", OLD, modified_by="Ann", modified_date=NEW, style_id=20
        ),
        content(2, "survey", None, AT_CONTENT_CUTOFF, style_id=21),
        content(
            3, "survey", "CORP\\ann", None, deleted=True, deleted_date=OLD, style_id=20
        ),
        content(4, "survey", None, OLD, style_id=21),
        content(
            10,
            "invitation",
            "bob",
            AT_WORK_CUTOFF,
            parent_id=1,
            last_sent=AT_CONTENT_CUTOFF,
        ),
        content(11, "invitation", parent_id=4, last_sent=NEW),
        content(12, "invitation", parent_id=1, last_sent=OLD),
        content(20, "style", None, OLD, name="Blue", in_use=True, is_editable=True),
        content(21, "style", None, OLD, name="Red", in_use=True, is_editable=True),
        content(22, "style", None, OLD, in_use=False, is_editable=True),
        content(
            30, "report", "OLD\\zed", None, report_type="Dashboard", modified_date=OLD
        ),
        content(40, "group"),
    ],
    "identity_links": [
        *[
            ("group_member", 40, name)
            for name in ("BOB", "ann", "ann", "cy", None, "X\\bob")
        ],
        ("group_member", 404, "corp\\dee"),
    ],
    "responses": [
        (1, 1, "X\\eve", OLD, OLD, None, None),
        (2, 1, "X\\eve", OLD, AT_RESPONSE_CUTOFF, False, OLD),
        (3, 1, None, OLD, OLD, True, None),
        (4, 3, "cy", OLD, None, None, None),
        (5, None, None, OLD, OLD, False, None),
        (6, 1, None, OLD, AT_CONTENT_CUTOFF, None, None),
    ],
    "response_answers": [
        (10, 1, 1, "q", "a@b.cc, A@B.cc", None),
        (11, 1, 1, "q", "c@d.ee", True),
        (12, 2, 1, "q", None, False),
        (13, 3, 1, "Q", "none@here", None),
        (14, None, None, None, "a@b.cc", None),
    ],
    "device_captures": [
        (1, 2, "q", "seen", OLD),
        (1, 2, "q", "seen", OLD),
        (2, 2, "q", "", NEW),
    ],
    "survey_exports": [
        (1, 1, "en-US", NEW, "bob@example.org"),
        (2, 1, "en-US", NEW, "Ann@example.org ann@example.org"),
        (3, 2, "en-US", OLD, "ann@example.org, who@example.org"),
        (4, 2, "de-DE", NEW, "bob@example.org"),
        (5, 3, "en-US", NEW, "bob@example.org"),
        (6, 4, "en-US", NEW, None),
    ],
    "api_replies": [
        page(
            1, "surveys", {"id": 1, "created_date": LONG_AGO}, {"id": 1}, {"id": None}
        ),
        *[page(2, "responses", {"id": 7, "last_edit": LONG_AGO}, {}, survey_id=1)] * 2,
        page(3, "invitations", {"id": 13, "last_sent": LONG_AGO}, survey_id=1),
        page(4, "invitations", {"id": 14, "last_sent": LONG_AGO}, survey_id=404),
        page(5, "dashboards", {"id": 30, "modified_date": "2023-06-24T00:00:00Z"}),
        make_reply(6, "contact_roles", ["Respondent"], contact_id="bob"),
        make_reply(
            7,
            "contact_roles",
            ["survey editor ", None, "Pilot", "Pilot"],
            contact_id="Bob",
        ),
        make_reply(8, "contact_roles", None, 500, contact_id="ann"),
        page(
            9,
            "contacts",
            {"id": "Admin"},
            {"id": ""},
            {"id": None},
            {"id": "cy"},
            {"id": "CY"},
        ),
        page(
            10, "survey_list", *[{"id": 1, "list_item_type": "SURVEY"}] * 2, {"id": 9}
        ),
    ],
}

# Maps a job name, optionally followed by the columns to compare (default: all), to expected rows.
EXPECTED = {
    "retention_counts": [
        ("survey", 1, 1, 4, 2, 1, 1),
        ("survey", 3, 1, 1, 0, 0, 0),
        ("survey", None, 0, 1, 1, 1, 0),
        ("total", None, 2, 6, 3, 2, 1),
    ],
    "deletion_integrity_audit": [
        ("live_answer_of_deleted_response", 13, 3),
        ("answer_without_response", 14, None),
        ("live_response_of_deleted_survey", 4, 3),
        ("response_without_survey", 5, None),
        ("deleted_without_stamp", 3, 1),
        ("stamped_but_live", 2, 1),
    ],
    "survey_purge_impact": [
        (1, 3, 0, AT_CONTENT_CUTOFF, 2, 0, False),
        (4, 0, 0, None, 0, 1, True),
    ],
    "styles_freed_by_purge": [(20, "Blue", 1)],
    "content_plan_drift": [
        (13, "invitation", "api"),
        (12, "invitation", "database"),
        (4, "survey", "database"),
        (22, "style", "database"),
        (30, "report", "database"),
    ],
    "admin_activity_profile": [
        ("ann", "survey", 0, 1, NEW, NEW),
        ("bob", "survey", 1, 0, OLD, OLD),
        ("bob", "invitation", 1, 0, AT_WORK_CUTOFF, AT_WORK_CUTOFF),
        ("cy", "credential", 0, 2, None, None),
        ("corp\\ann", "survey", 1, 0, None, None),
        ("old\\zed", "report", 1, 0, None, None),
    ],
    "dormant_admins": [
        ("bob", 2, AT_WORK_CUTOFF, AT_LOGIN_CUTOFF, False),
        ("corp\\dee", 1, None, None, False),
    ],
    "role_source_drift": [
        ("bob", "pilot", "api", False),
        ("bob", "survey administrator", "database", True),
    ],
    "demotion_policy_conflicts": [
        ("ann", "active_only", AT_REBUILD_CUTOFF),
        ("cy", "qualified_only", NEW),
    ],
    "identity_change_log": [
        ("identity_roles", "corp\\Dee", "Dee", 1),
        ("responses", "X\\eve", "eve", 2),
        ("group_member", "X\\bob", "bob", 1),
        ("group_member", "corp\\dee", "dee", 1),
        ("survey", "CORP\\ann", "ann", 1),
    ],
    "migration_residue": [
        ("credentials.unique_identifier", "corp\\dee", 1, True),
        ("credentials.unique_identifier", "corp\\ann", 1, True),
        ("login_activity.unique_identifier", "old\\zed", 1, False),
        ("content_objects.created_by", "old\\zed", 1, False),
    ],
    "migration_cutover": [
        ("corp\\ann", "ann", 1, 4, "same_address", True),
        ("corp\\dee", "dee", 2, 2, "imported", True),
        ("x\\bob", "bob", 1, 7, "unconfirmed", False),
        ("x\\eve", "eve", 2, 2, "no_account", False),
    ],
    "orphan_identities": [
        ("", 1, 0, 0, 0),
        ("x\\bob", 0, 1, 0, 0),
        ("old\\zed", 0, 0, 1, 0),
        ("x\\eve", 0, 0, 0, 2),
    ],
    "leaked_contact_exposure": [
        ("ann@example.org", 2, 3, 2, True),
        ("who@example.org", 1, 1, 0, False),
    ],
    "answer_email_scan": [(1, "q", 2, 1, 2, 1), (None, None, 1, 1, 1, 1)],
    "group_recipient_lists": [(40, 1, 2, ["ann@example.org", "bob@example.org"])],
    "child_page_load": [
        (2, 1, "responses", 1, 7, OLD),
        (2, 2, "responses", 1, None, None),
        (3, 1, "invitations", 1, 13, OLD),
    ],
    "expired_responses response_id": [(1,), (5,)],
    "soft_delete response_id deleted deleted_date": [
        (1, True, NOW),
        (2, False, OLD),
        (3, True, None),
        (4, None, None),
        (5, True, NOW),
        (6, None, None),
    ],
    "cascade_soft_delete answer_id deleted": [
        (10, True),
        (11, True),
        (12, False),
        (13, None),
        (14, None),
    ],
    "expired_invitations object_id": [(12,)],
    "expired_reports object_id": [(30,)],
    "expired_surveys object_id": [(1,), (4,)],
    "expired_styles object_id": [(22,)],
    "content_purge_plan": [
        ("/api/v1/surveys/1/invitations/12", 1, "invitation", 12, 1, "hard"),
        ("/api/v1/reports/30", 2, "report", 30, None, "hard"),
        ("/api/v1/surveys/1", 3, "survey", 1, None, "soft"),
        ("/api/v1/surveys/4", 3, "survey", 4, None, "soft"),
        ("/api/v1/style-templates/22", 4, "style", 22, None, "hard"),
    ],
    "hard_delete object_id": [(key,) for key in (1, 2, 3, 4, 10, 11, 20, 21, 40)],
    "actors_since identity_key": [("ann",)],
    "actors_ever identity_key": [
        ("ann",),
        ("bob",),
        ("cy",),
        ("corp\\ann",),
        ("old\\zed",),
    ],
    "recent_logins": [
        ("ann", AT_REBUILD_CUTOFF),
        ("cy", NEW),
        ("cy", NEW),
        (None, NEW),
    ],
    "role_members identity_key": [("admin",), ("ann",), ("bob",), ("corp\\dee",)],
    "protected_identities": [("admin",), ("ann",), ("bob",), ("corp\\dee",)],
    "respondents_only": [("cy",), ("",)],
    "classify_admins identity_key is_admin": [
        *[(name, True) for name in ("admin", "ann", "bob", "corp\\dee")],
        *[(name, False) for name in ("cy", "corp\\ann")],
    ],
    "recent_contacts_by_status": [
        ("ann", AT_REBUILD_CUTOFF, True),
        *[("cy", NEW, False)] * 2,
    ],
    "write_id_lists": [("ann", True), ("cy", False)],
    "demotable_contacts identity_key contact_id": [("cy", "CY")],
    "inactive_contacts identity_key": [
        ("bob",),
        ("cy",),
        ("corp\\dee",),
        ("corp\\ann",),
    ],
    "qualified_admins identity_key": [("cy",)],
    "remaining_respondents identity_key": [
        ("ann",),
        ("bob",),
        ("corp\\dee",),
        ("corp\\ann",),
    ],
    "role_grants": [
        *[
            (name, role)
            for name in ("Ann", "bob", "CORP\\dee", "CORP\\ann")
            for role in (6, 7)
        ],
        *[("cy", role) for role in (2, 3, 4, 5)],
    ],
    "group_from_role identity_key member_id": [("corp\\dee", "corp\\Dee")],
    "migrated_usernames": [("ann",), ("bob",), ("Dee",), ("eve",)],
    "items_of_type id": [(1,)],
    "email_summary survey_id export_id match_count": [
        (1, 2, 2),
        (2, 3, 2),
        (3, 5, 1),
        (4, 6, 0),
    ],
    "overlay_captured answer_id changed": [(key, key == 12) for key in range(10, 15)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since each mostly waits on short Spark jobs."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(job_name, *columns):
        return to_multiset(load_jobs()[job_name](spark, data_dir), *columns)

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_job, *case.split()) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_job_returns_expected_rows(results, case):
    assert results[case].result() == to_multiset(EXPECTED[case])


def test_migration_cutover_is_idempotent(spark, data, out):
    cutover = load_jobs()["migration_cutover"]
    cutover(spark, data(**TABLES), output_dir=out)
    assert cutover(spark, out, output_dir=out).isEmpty()
    accounts = to_multiset(
        load_table(spark, out, "credentials"), "unique_identifier", "email"
    )
    assert (
        accounts.total() == len(TABLES["credentials"]) + 1
        and accounts["dee", "dee@example.org"]
    )


def test_match_suggestions_detect_single_character_typo_in_short_name(spark, data):
    data_dir = data(
        identity_roles=[("X\\maria", 1)], credentials=[("marian", "m@example.org")]
    )
    suggestions_df = load_jobs()["account_match_suggestions"](spark, data_dir)
    assert to_multiset(suggestions_df, "account_key", "evidence") == to_multiset(
        [("marian", "one_slip")]
    )
