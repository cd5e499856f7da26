"""Test sketch estimates against exact results and evaluate models on held-out data."""

import math
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from stewardry.models.quality import evaluate_binary_classifier
from stewardry.operators.activity import ACTIVITY_KINDS
from stewardry.plans.activity.forecasts import login_return_model, role_mining
from stewardry.plans.activity.reports import approx_active_identities
from stewardry.plans.invitations.jobs import (
    recipient_rejection_model,
    recipient_screening,
)
from stewardry.plans.retention.reports import (
    approx_affected_respondents,
    response_age_quantiles,
)
from tests.support import (
    query_rows,
    at,
    to_multiset,
    figures,
    make_reply,
    get_run_output_path,
    sample_dir,
    values,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.1")


def assert_close_counts(actual_df, expected_rows):
    """Assert that keys match and counts (the last column) are within 5% or 2. Zeros must be exact."""
    estimates = {tuple(row[:-1]): row[-1] for row in actual_df.collect()}
    assert estimates.keys() == {row[:-1] for row in expected_rows}
    for *key, true_count in expected_rows:
        assert abs(estimates[tuple(key)] - true_count) <= (
            max(2, 0.05 * true_count) if true_count else 0
        )


def test_approx_affected_respondents_is_within_tolerance(spark, folder):
    expected_sql = """
        SELECT if(grouping(survey_id) = 1, 'total', 'survey'), survey_id, count(*),
               count(DISTINCT lower(rtrim(unique_identifier, ' ')))
        FROM expired_responses GROUP BY ROLLUP (survey_id)"""
    assert_close_counts(
        approx_affected_respondents(spark, folder), query_rows(folder, expected_sql)
    )


def test_approx_active_identities_is_within_tolerance(spark, folder):
    expected_sql = """
        WITH logins AS (
            SELECT identity_key, last_login::DATE AS day, identity_key IN (FROM admins) AS is_admin
            FROM login_rows)
        SELECT day, is_admin, count(*), (
            SELECT count(DISTINCT identity_key) FROM logins other
            WHERE other.is_admin = logins.is_admin AND logins.day - other.day BETWEEN 0 AND 29)
        FROM logins GROUP BY day, is_admin"""
    assert_close_counts(
        approx_active_identities(spark, folder), query_rows(folder, expected_sql)
    )


def test_age_quantile_rank_error_is_within_half_a_percent(spark, folder):
    expected_sql = """
        SELECT if(grouping(survey_id) = 1, 'total', 'survey'), survey_id,
               list_sort(list(DATE '2024-06-01' - last_edit::DATE))
        FROM live_responses WHERE last_edit IS NOT NULL GROUP BY ROLLUP (survey_id)"""
    groups = {
        (level, survey_id): ages
        for level, survey_id, ages in query_rows(folder, expected_sql)
    }
    for level, survey_id, size, *quantiles in response_age_quantiles(
        spark, folder
    ).collect():
        ages = groups.pop((level, survey_id))
        assert size == len(ages)
        for q, age in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * size)
            max_rank = math.ceil((q + 0.005) * size)
            assert age in ages[max(min_rank, 1) - 1 : max_rank]
    assert not groups


def test_totals_exist_even_without_responses(spark, data):
    assert to_multiset(approx_affected_respondents(spark, data())) == to_multiset(
        [("total", None, 0, 0)]
    )
    assert to_multiset(response_age_quantiles(spark, data())) == to_multiset(
        [("total", None, 0, None, None, None)]
    )


def test_auc_matches_pairwise_concordance(spark):
    rng = Random(1)
    rows = [
        (score, rng.random() < score)
        for score in [rng.randrange(11) / 10 for _ in range(200)]
    ]
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (True, False)
    )
    expected_auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)]
    )
    metrics = evaluate_binary_classifier(
        spark.createDataFrame(rows, "p double, y boolean"), "p", "y"
    )
    assert metrics["area_under_roc"] == pytest.approx(expected_auc)
    assert metrics["observed_share"] == len(positives) / 200


def test_auc_distinguishes_nearly_equal_probabilities(spark, large_data_plans):
    df = spark.range(400).selectExpr("0.5 + id * 1e-12 AS p", "id >= 300 AS y")
    assert evaluate_binary_classifier(df, "p", "y")["area_under_roc"] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_login_return_model_meets_auc_and_calibration_thresholds(spark, out, scale):
    forecast = login_return_model(spark, sample_dir(scale), output_dir=out)
    expected_sql = """
        SELECT identity_key, max(last_login) FILTER (last_login < DATE '2024-03-01') AS last_seen,
               bool_or(last_login >= DATE '2024-03-01' AND last_login < DATE '2024-05-30')
        FROM login_rows GROUP BY identity_key HAVING last_seen IS NOT NULL"""
    assert to_multiset(forecast.drop("probability")) == to_multiset(
        query_rows(sample_dir(scale), expected_sql)
    )
    metrics = figures(out)
    assert metrics["area_under_roc"] >= 0.7
    assert metrics["predicted_share"] == pytest.approx(
        metrics["observed_share"], abs=0.1
    )


def test_future_logins_do_not_leak_into_forecast(spark, data, messy_dir):
    history = query_rows(
        messy_dir, "FROM login_activity WHERE last_login < DATE '2024-03-01'"
    )
    with_future, without_future = (
        login_return_model(spark, data_dir)
        for data_dir in (messy_dir, data(login_activity=history[::-1]))
    )
    assert to_multiset(with_future, "identity_key", "probability") == to_multiset(
        without_future, "identity_key", "probability"
    )


def test_insufficient_history_falls_back_to_default_probability(spark, data):
    forecast = login_return_model(
        spark, data(login_activity=[("ann", at("2024-02-28"))])
    )
    assert to_multiset(forecast) == to_multiset([("ann", at("2024-02-28"), False, 0.5)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rejection_model_meets_auc_threshold_on_held_out_replies(spark, out, scale):
    scored = recipient_rejection_model(spark, sample_dir(scale), output_dir=out)
    expected_sql = """
        SELECT reply_id, entry_pos, email, rejected FROM verdicts
        WHERE email IS NOT NULL AND received_at >= DATE '2024-01-01'"""
    assert to_multiset(
        scored.where("risk BETWEEN 0 AND 1").drop("risk")
    ) == to_multiset(query_rows(sample_dir(scale), expected_sql))
    assert figures(out)["area_under_roc"] >= 0.75


# Synthetic training data: the server rejected every address in one of the two domains.
PAST_RECIPIENT_RESULTS = make_reply(
    1,
    "recipient_results",
    [
        {"email": f"{index}@{domain}.example", "status": status}
        for index in range(20)
        for domain, status in [("good", "Valid"), ("bad", "Invalid")]
    ],
    received_at=at("2023-01-01"),
)


def test_screening_with_saved_model_matches_newly_trained_model(spark, data, out):
    campaigns = [
        {"campaign_key": 1, "recipients": ["x@good.example", None, " X@bad.example"]}
    ]
    data_dir = data(api_replies=[PAST_RECIPIENT_RESULTS], campaigns=campaigns)
    new_model_result = recipient_screening(spark, data_dir)
    assert to_multiset(new_model_result.drop("risk")) == to_multiset(
        [(1, 3, " X@bad.example")]
    )
    recipient_rejection_model(spark, data_dir, output_dir=out)
    model_dir = str(get_run_output_path(out, "model"))
    saved_model_result = recipient_screening(
        spark, data(campaigns=campaigns), model_dir=model_dir
    )
    assert to_multiset(saved_model_result) == to_multiset(new_model_result)


def test_risk_depends_on_address_not_label(spark, data):
    held_out_results = [
        {"email": f"new@{domain}.example", "status": status}
        for domain in ("good", "unseen", "bad")
        for status in ("Valid", "Invalid")
    ]
    data_dir = data(
        api_replies=[
            PAST_RECIPIENT_RESULTS,
            make_reply(2, "recipient_results", held_out_results),
        ]
    )
    risks = [
        row.risk
        for row in recipient_rejection_model(spark, data_dir)
        .orderBy("entry_pos")
        .collect()
    ]
    assert risks[::2] == risks[1::2]
    assert risks[0] < risks[2] < risks[4]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_role_clusters_explain_most_activity_variance(spark, scale):
    counts = defaultdict(lambda: np.zeros(len(ACTIVITY_KINDS)))
    for name, kind in query_rows(
        sample_dir(scale), "SELECT identity_key, kind FROM any_work"
    ):
        counts[name][ACTIVITY_KINDS.index(kind)] += 1
    roles = role_mining(spark, sample_dir(scale)).toPandas()
    assert dict(zip(roles.identity_key, roles.actions)) == {
        name: activity.sum() for name, activity in counts.items() if activity.sum() >= 5
    }

    profiles = np.array(
        [counts[name] / counts[name].sum() for name in roles.identity_key]
    )
    centroids = np.array(
        [profiles[roles.cluster == cluster].mean(axis=0) for cluster in roles.cluster]
    )
    assert set(roles.cluster) == set(range(5))
    assert np.allclose(
        roles.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-9
    )
    assert (roles.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_role_mining_handles_fewer_identities_than_clusters(spark, data):
    roles = role_mining(
        spark,
        data(credentials=[{"created_by": "ann"}] * 5 + [{"created_by": "bob"}] * 4),
    )
    assert values(roles, "identity_key") == ["ann"] and values(roles, "distance") == [
        0.0
    ]
