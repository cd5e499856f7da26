"""Check each job's output against its DuckDB reference SQL and its plan for unscalable operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from stewardry.catalog import load_jobs, get_expected_sql
from stewardry.frames import skew
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_equals_sql,
    get_physical_plan,
    sample_dir,
    write_tables,
)

JOBS = {
    name: job
    for name, job in load_jobs().items()
    if not job.__module__.endswith("loaders")
}

# Jobs with approximate or heuristic results. They are tested by their own criteria elsewhere.
WITHOUT_SQL = {
    "account_match_suggestions",
    "approx_active_identities",
    "approx_affected_respondents",
    "login_return_model",
    "recipient_rejection_model",
    "recipient_screening",
    "response_age_quantiles",
    "role_mining",
    "stream_email_alerts",
}

# The messy dataset also runs with session settings that are not tailored to this library.
SESSIONS = {
    "sample": {},
    "messy": {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {"spark.sql.ansi.enabled": "false"},
}

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
    if expected_sql := get_expected_sql(job):
        assert_equals_sql(result_df, data_dir, expected_sql)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_dir, tmp_path_factory):
    """Run the selected checks concurrently, since each mostly waits for short Spark jobs."""
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    sessions = {tables: spark.newSession() for tables in SESSIONS}
    for tables, session in sessions.items():
        for key, value in SESSIONS[tables].items():
            session.conf.set(key, value)
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_job_returns_what_its_sql_states
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        monkeypatch.setattr(skew, "ROWS_PER_DRAW", 10)
        monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0)
        yield {
            (tables, name): pool.submit(
                check, sessions[tables], JOBS[name], data_dirs[tables]
            )
            for tables, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", SESSIONS)
def test_job_returns_what_its_sql_states(outcomes, tables, name):
    outcomes[tables, name].result()
