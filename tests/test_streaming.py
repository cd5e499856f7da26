"""Streams end with the same result whatever the order, the batches and the restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stewardry.catalog import get_expected_sql
from stewardry.errors import MissingTable, PublishConflict, SchemaMismatch
from stewardry.plans.retention.jobs import soft_delete_purge
from stewardry.snapshots import Draft, open_snapshot
from stewardry.streaming import jobs
from stewardry.streaming.feeds import Pace
from stewardry.streaming.store import Store, StoredTable
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    make_arrow_table,
    query_rows,
    assert_equals_sql,
    at,
    to_multiset,
    settings,
    values,
    write_tables,
)

FEEDS = {
    jobs.stream_response_pages: "api_replies",
    jobs.stream_capture_overlay: "device_captures",
    jobs.stream_answer_cascade: "response_answers",
    jobs.stream_qualified_admins: "login_activity",
    jobs.stream_daily_logins: "login_activity",
    jobs.stream_recipient_warnings: "api_replies",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def combine_folders_early(monkeypatch):
    monkeypatch.setattr("stewardry.streaming.store.FAN_IN", 2)


class LandingZone:
    """A copy of a data folder in which one table arrives, shuffled, in four files."""

    def __init__(self, source: str, table: str, folder: Path) -> None:
        shutil.copytree(
            source, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.data_dir = str(folder)
        self._target = folder / f"{table}.parquet"
        self._target.mkdir()
        rows = pq.read_table(f"{source}/{table}.parquet")
        order = Random(1).sample(range(len(rows)), len(rows))
        self._waiting = [rows.take(order[start::4]) for start in range(4)]

    def deliver(self, files: int) -> None:
        for _ in range(files):
            pq.write_table(
                self._waiting.pop(), self._target / f"{len(self._waiting)}.parquet"
            )


def simulate_crash_after_batch(output_dir: str, job) -> None:
    """Leave the progress as a crash would that struck right after a batch was stored."""
    commits = Path(output_dir, job.__name__, "_progress", "commits")
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    for path in commits.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last):
            path.unlink()


@pytest.mark.parametrize("job", FEEDS)
def test_a_stream_survives_crashes_before_and_after_storing_a_batch(
    spark, messy_dir, tmp_path, out, monkeypatch, job
):
    landing = LandingZone(messy_dir, FEEDS[job], tmp_path / "landing")

    def run():
        return job(spark, landing.data_dir, output_dir=out, pace=ONE_FILE_PER_BATCH)

    assert run().isEmpty()
    landing.deliver(2)
    run()
    simulate_crash_after_batch(out, job)
    landing.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Draft, "commit")
        run()
    assert_equals_sql(run(), messy_dir, get_expected_sql(job))
    assert open_snapshot(spark, f"{out}/{job.__name__}").notes["batch_id"] == 3


def test_a_stream_resumes_only_with_its_own_settings_and_progress(
    spark, messy_dir, tmp_path, out
):
    jobs.stream_qualified_admins(spark, messy_dir, output_dir=out)
    with pytest.raises(PublishConflict, match="settings"):
        jobs.stream_qualified_admins(
            spark, messy_dir, output_dir=out, protected=["root"]
        )
    copy = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(PublishConflict):
        jobs.stream_qualified_admins(spark, messy_dir, output_dir=str(copy))


def test_a_purged_answer_does_not_come_back_through_a_stream(
    spark, data, out, tmp_path
):
    folder = data(
        responses=[
            {"response_id": 1, "deleted": True, "deleted_date": at("2020-01-01")},
            (2,),
        ],
        response_answers=[(10, 1), (20, 2)],
    )
    jobs.stream_answer_cascade(spark, folder, output_dir=out)
    for purged in (str(tmp_path / "elsewhere"), folder):
        soft_delete_purge(spark, folder, output_dir=purged)
        assert values(jobs.stream_answer_cascade(spark, purged), "answer_id") == [20]
    with pytest.raises(PublishConflict, match="source"):
        jobs.stream_answer_cascade(spark, folder, output_dir=out)


def get_shuffle_write_bytes(spark):
    """What all tasks of the session have written to shuffles so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Large tables that stand still. The logins and captures are few, and one capture is late."""
    keys, now = range(60_000), at("2024-05-30")
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        responses=[(key,) for key in keys],
        response_answers=[(key, key, 1, "userAgent") for key in keys],
        credentials=[{"created_by": f"user{key}"} for key in keys],
        identity_roles=[(f"user{key}", 1) for key in keys],
        login_activity=[("user1", now), ("user2", now)],
        device_captures=[(key, key, "userAgent", "seen", now) for key in (1, 59_999)],
    )


@pytest.mark.parametrize(
    "job", [job for job, table in FEEDS.items() if table != "api_replies"]
)
def test_a_small_batch_does_not_shuffle_the_large_static_side(
    spark, lopsided_dir, tmp_path, monkeypatch, job
):
    folder = shutil.copytree(lopsided_dir, tmp_path / "data")
    apply = Store.apply
    shuffled = []
    if job is jobs.stream_answer_cascade:
        answers = make_arrow_table("response_answers", [(1, 1), (2, 59_999)])
        pq.write_table(answers, folder / "response_answers.parquet")

    def measured(store, *arguments):
        before = get_shuffle_write_bytes(spark)
        apply(store, *arguments)
        shuffled.append(get_shuffle_write_bytes(spark) - before)

    monkeypatch.setattr(Store, "apply", measured)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_equals_sql(job(spark, str(folder)), str(folder), get_expected_sql(job))
    assert 0 < max(shuffled) < 20_000


def test_a_stream_refuses_a_missing_or_mismatched_table(spark, data, tmp_path):
    with pytest.raises(MissingTable):
        jobs.stream_email_alerts(spark, str(tmp_path))
    shutil.copy(f"{data()}/app_roles.parquet", tmp_path / "survey_exports.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.stream_email_alerts(spark, str(tmp_path))


def test_unusable_pages_are_quarantined_once(spark, messy_dir, tmp_path, out):
    landing = LandingZone(messy_dir, "api_replies", tmp_path / "landing")
    landing.deliver(4)
    jobs.stream_response_pages(
        spark, landing.data_dir, output_dir=out, pace=Pace(files_per_batch=2)
    )
    expected = query_rows(
        messy_dir,
        "SELECT reply_id, body FROM parsed_replies WHERE resource = 'responses' AND NOT usable",
    )
    assert to_multiset(
        Store(spark, f"{out}/stream_response_pages").read(jobs.QUARANTINE),
        "reply_id",
        "body",
    ) == to_multiset(expected)


def test_an_alert_is_raised_once_and_names_an_export_that_has_the_address(
    spark, messy_dir, tmp_path, out
):
    landing = LandingZone(messy_dir, "survey_exports", tmp_path / "landing")

    def run():
        return to_multiset(
            jobs.stream_email_alerts(
                spark, landing.data_dir, output_dir=out, pace=ONE_FILE_PER_BATCH
            )
        )

    assert not run()
    landing.deliver(2)
    early = run()
    simulate_crash_after_batch(out, jobs.stream_email_alerts)
    landing.deliver(2)
    alerts = run()
    sightings = query_rows(
        messy_dir,
        """SELECT survey_id, lower(unnest(emails)), export_id,
                  'http://127.0.0.1/admin/surveys/' || survey_id
           FROM scanned_exports WHERE language_code = 'en-US'""",
    )
    assert early < alerts <= to_multiset(sightings)
    assert to_multiset(alert[:2] for alert in alerts.elements()) == to_multiset(
        {row[:2] for row in sightings}
    )


@pytest.mark.parametrize(
    ("fan_in", "expected"),
    [(2, [1, 1, 2, 2, 1, 2, 2, 3, 1]), (3, [1, 2, 1, 1, 2, 3, 2, 3, 4])],
)
def test_a_stored_table_keeps_few_folders_and_ignores_replays(
    spark, out, monkeypatch, fan_in, expected
):
    monkeypatch.setattr("stewardry.streaming.store.FAN_IN", fan_in)
    total = StoredTable("total", lambda rows: rows.agg(F.sum("id").alias("id")))
    store, folders = Store(spark, out), []
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 7):
        store.apply(batch_id, lambda: store.upsert(total, spark.range(1, 2)))
        folders.append(len(open_snapshot(spark, out).folders["total"]))
    assert folders == expected
    assert to_multiset(store.read(total)) == to_multiset([(8,)])
