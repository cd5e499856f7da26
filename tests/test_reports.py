"""Test reports against small, hand-computed cases. Accounts and addresses are synthetic."""

from stewardry.plans.activity.reports import action_login_trace, audit_attribution_gap
from stewardry.plans.content.reports import empty_folder_sweep, stranded_content
from stewardry.plans.devices.reports import device_breakdown, frequent_user_agents
from stewardry.plans.identity.reports import (
    identity_clusters,
    migration_role_gains,
    provisioning_chains,
)
from stewardry.plans.ingest.reports import listing_completeness_check
from stewardry.plans.invitations.reports import (
    invitation_response_rate,
    recipient_reconciliation,
)
from stewardry.plans.leaks.reports import leak_history
from tests.support import at, to_multiset, page, make_reply

OLD, NEW = at("2020-01-01"), at("2024-05-30")


def content(object_id, kind, **columns):
    return {"object_id": object_id, "kind": kind, **columns}


def test_login_explains_actions_within_one_day_inclusive(spark, data):
    login_time = at("2024-01-10")
    action_times = [OLD, login_time, at("2024-01-11"), at("2024-01-11T00:00:00.000001")]
    data_dir = data(
        content_objects=[
            content(key, "survey", created_by="Ann", created_date=action_time)
            for key, action_time in enumerate(action_times)
        ],
        login_activity=[("ann ", login_time), ("ann", NEW), ("bob", OLD)],
    )
    trace_df = action_login_trace(spark, data_dir)
    assert to_multiset(
        trace_df, "object_id", "prior_login", "unexplained"
    ) == to_multiset(
        [
            (0, None, True),
            (1, login_time, False),
            (2, login_time, False),
            (3, login_time, True),
        ]
    )


def test_attribution_gap_reports_only_wrongly_credited_or_missed_users(spark, data):
    edits = [("idle", "editor"), ("idle", "both"), ("both", "busy")]
    styles = [
        content(key, "style", created_by=creator, modified_by=editor, modified_date=NEW)
        for key, (creator, editor) in enumerate(edits)
    ]
    survey = content(9, "survey", created_by="busy", created_date=NEW)
    gap_df = audit_attribution_gap(spark, data(content_objects=[*styles, survey]))
    assert to_multiset(gap_df) == to_multiset(
        [("idle", "wrongly_credited", 2), ("editor", "missed", 1)]
    )


def test_folder_sweep_counts_surveys_once_in_cycles_and_traverses_only_folders(
    spark, data
):
    parent_ids = {1: 2, 2: 1, 3: 1, 4: None, 5: 20}
    objects = [
        *[
            content(key, "folder", parent_id=parent_id)
            for key, parent_id in parent_ids.items()
        ],
        content(10, "survey", parent_id=3, created_date=OLD),
        content(11, "survey", parent_id=2),
        content(12, "survey", parent_id=5, created_date=NEW),
        content(20, "survey", parent_id=4, deleted=True),
    ]
    expected = {
        1: (2, 1, "kept"),
        2: (2, 1, "kept"),
        3: (1, 1, "emptied"),
        4: (0, 0, "empty"),
    }
    sweep_df = empty_folder_sweep(spark, data(content_objects=objects))
    assert {row[0]: row[1:] for row in sweep_df.collect()} == {
        **expected,
        5: (1, 0, "kept"),
    }


def test_content_is_stranded_unless_a_user_has_account_recent_login_and_edit_access(
    spark, data
):
    data_dir = data(
        content_objects=[
            *[content(key, "survey", created_by="gone") for key in (1, 2)],
            content(3, "report"),
        ],
        identity_links=[
            ("access_entry", 1, "ANN", "edit"),
            ("access_entry", 2, "ann", "view"),
        ],
        credentials=[("ann",)],
        login_activity=[("ann", NEW), ("gone", NEW)],
    )
    stranded_df = stranded_content(spark, data_dir)
    assert to_multiset(stranded_df) == to_multiset(
        [(2, "survey", 1, NEW), (3, "report", 0, None)]
    )


def test_identity_with_only_unknown_roles_gains_roles_on_merge(spark, data):
    roles = [("A\\ann", 1), ("a\\ANN", 1), ("B\\ann", 1), ("C\\ann", 99), ("bob", 6)]
    gains_df = migration_role_gains(
        spark, data(identity_roles=roles, credentials=[("ann",)])
    )
    assert to_multiset(gains_df) == to_multiset(
        [("c\\ann", 1, "ann", 2, True), ("ann", 1, "ann", 2, True)]
    )


def test_accounts_cluster_only_on_matches_within_the_same_attribute(spark, data):
    credentials = [
        ("ann", None, ""),
        ("LAB\\ann", "A@x.org"),
        ("bob", " a@x.org", "555"),
        ("cy", None, "555"),
        ("dee", "555", ""),
    ]
    clusters_df = identity_clusters(spark, data(credentials=credentials))
    expected_cluster = [(name, "ann", 4) for name in ("ann", "lab\\ann", "bob", "cy")]
    assert to_multiset(clusters_df) == to_multiset(
        [*expected_cluster, ("dee", "dee", 1)]
    )


def test_provisioning_chains_use_creator_from_earliest_credential_row(spark, data):
    rows = [
        ("ann", "cy", None),
        ("ann", None, OLD),
        ("ann", "Zed", OLD),
        ("bob", "ann", NEW),
    ]
    credentials = [
        {"unique_identifier": name, "created_by": creator, "created": created}
        for name, creator, created in rows
    ]
    chains_df = provisioning_chains(spark, data(credentials=credentials))
    assert to_multiset(chains_df) == to_multiset(
        [("ann", "zed", "zed", 1), ("bob", "ann", "zed", 2)]
    )


def test_reappearing_email_starts_a_new_leak_interval(spark, data):
    versions = ["a@x.org", "", "A@x.org", "clean", "a@x.org"]
    days = [at(f"2024-01-0{day}") for day in range(1, 6)]
    exports = [(key, 7, "en-US", days[key], text) for key, text in enumerate(versions)]
    assert to_multiset(
        leak_history(spark, data(survey_exports=exports))
    ) == to_multiset(
        [(7, "a@x.org", 0, days[0], 2, days[3]), (7, "a@x.org", 4, days[4], 1, None)]
    )


def test_incomplete_listing_resumes_at_first_gap_or_after_last_page(spark, data):
    page_sizes = {1: {1: 2, 2: 0}, 2: {1: 1, 4: 0}, 3: {1: 1}}
    replies = [
        page(
            10 * listing_id + page_num,
            "surveys",
            *[{}] * size,
            listing_id=listing_id,
            page_num=page_num,
        )
        for listing_id, sizes in page_sizes.items()
        for page_num, size in sizes.items()
    ]
    progress_df = listing_completeness_check(spark, data(api_replies=replies)).drop(
        "resource"
    )
    assert to_multiset(progress_df) == to_multiset(
        [(1, 2, 0, 2, True, None), (2, 4, 2, 1, False, 2), (3, 1, 0, 1, False, 2)]
    )


def test_response_at_link_expiry_counts_as_late(spark, data):
    sent_at = at("2024-01-01")
    expires_at = at("2024-01-08")
    response_starts = [("ann", sent_at), ("ann", NEW), ("bob", expires_at), ("cy", OLD)]
    data_dir = data(
        content_objects=[
            content(key, "invitation", parent_id=7, last_sent=sent_at) for key in (1, 2)
        ],
        identity_links=[
            ("invitation_recipient", 1, name) for name in ("ann", "bob", "cy", "dee")
        ],
        responses=[(key, 7, *start) for key, start in enumerate(response_starts)],
    )
    rates_df = invitation_response_rate(spark, data_dir)
    assert to_multiset(rates_df) == to_multiset(
        [(1, 4, 1, 1, 0.25), (2, 0, 0, 0, None)]
    )


def test_recipient_reconciliation_uses_only_latest_usable_reply(spark, data):
    def make_results_reply(reply_id, *entries, status=200):
        body = [
            {"email": email, "status": recipient_status}
            for email, recipient_status in entries
        ]
        return make_reply(reply_id, "recipient_results", body, status, campaign_key=1)

    data_dir = data(
        campaigns=[
            {"campaign_key": 1, "recipients": ["a", " A", "b", "c", "", None]},
            (2,),
        ],
        api_replies=[
            make_results_reply(1, ("c", "Valid")),
            make_results_reply(
                2, ("a", "Valid"), ("A", "Duplicate"), ("b", None), ("z", "Valid")
            ),
            make_results_reply(3, status=500),
        ],
    )
    counts_df = recipient_reconciliation(spark, data_dir)
    assert to_multiset(counts_df) == to_multiset(
        [(1, True, 3, 1, 1, 1, 1), (2, False, 0, 0, 0, 0, 0)]
    )


def test_latest_user_agent_determines_response_platform(spark, data):
    agents = [
        (1, "Fox (Old)"),
        (1, "Fox ( Phone 3; arm) MOBILE"),
        (1, ""),
        (2, "Fox (;x) (y)"),
    ]
    captures = [
        (key, response_id, "userAgent", agent, NEW)
        for key, (response_id, agent) in enumerate(agents)
    ]
    breakdown_df = device_breakdown(
        spark, data(device_captures=captures, responses=[(1, 7), (2, 7)])
    )
    assert to_multiset(breakdown_df) == to_multiset(
        [(7, "phone 3", True, 1, 0.5), (7, "unknown", False, 1, 0.5)]
    )


def test_frequent_user_agents_includes_exactly_one_percent_and_ignores_duplicates(
    spark, data
):
    agents = ["rare", "edge", "edge", *["common"] * 197]
    captures = [(key, 1, "userAgent", agent, NEW) for key, agent in enumerate(agents)]
    frequent_df = frequent_user_agents(
        spark, data(device_captures=captures + captures[:1] * 50)
    )
    assert to_multiset(frequent_df) == to_multiset(
        [("edge", 2, 200), ("common", 197, 200)]
    )
