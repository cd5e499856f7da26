"""Execution context for a single job run: output locations and preview (dry-run) mode.

An output folder has the following layout, and can serve as the next job's data folder::

    _snapshots/, tables/     published tables
    outbox/                  API requests to deliver
    runs/<run>/<name>/       audit records, rejected rows and exports
    runs/<run>/report.json   run metrics, written last
"""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import cached_property
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import storage
from stewardry.operators.listings import require_complete_listings
from stewardry.operators.requests import RequestPlan
from stewardry.schemas import TableSet
from stewardry.sinks.outbox import write_outbox
from stewardry.snapshots import Snapshot, write_snapshot
from stewardry.sources.replies import parse_replies, unusable

log = logging.getLogger("stewardry")


class Run:
    """Manages a job's outputs. In ``preview`` mode, metrics are logged and nothing is written.

    Row counts and writes of rejected rows are non-blocking: they run in background threads
    alongside the job's main steps, and the run waits for them on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_dir: str | None,
        *,
        preview: bool = False,
    ) -> None:
        self.spark = spark
        self.job = job
        self.preview = preview
        self.figures: dict[str, Any] = {}
        self._chosen_dir = output_dir
        self._name = f"{storage.generate_unique_name()}-{job}"
        self._cached: list[DataFrame] = []
        self._side_work = ThreadPoolExecutor()
        self._counts: dict[str, Future[int]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._side_work.shutdown()
        for df in reversed(self._cached):
            df.unpersist()
        if exc_type is None and self._counts:
            self.report(
                **{name: future.result() for name, future in self._counts.items()}
            )
        if exc_type is None and not self.preview:
            report = json.dumps({"job": self.job, **self.figures}, indent=2)
            storage.create_text_atomically(
                self.spark, self.folder("report.json"), report
            )
            log.info("%s wrote to %s", self.job, self.output_dir)

    @cached_property
    def output_dir(self) -> str:
        """The caller's output folder, defaulting to a new one in the cluster's shared folder."""
        return str(self._chosen_dir or storage.new_shared_path(self.spark, self.job))

    def folder(self, name: str) -> str:
        """Return the path of this run's output called ``name``."""
        return f"{self.output_dir}/runs/{self._name}/{name}"

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the run ends. Lost partitions are recomputed from lineage."""
        self._cached.append(rows.persist())
        return rows

    def once(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` to a scratch table for reuse across multiple outputs."""
        return rows if self.preview else storage.materialize(rows)

    def record(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` for auditing, and return the stored copy so all outputs are consistent."""
        if self.preview:
            return rows
        return storage.write_and_read(rows, self.folder(name), partition_by)

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Save rows that the job cannot process for manual review, and report their count."""
        if self.preview:
            self.count(**{name: rows})
        else:
            folder = self.folder(name)
            self._count_beside(
                name, lambda: storage.write_and_read(rows, folder).count()
            )

    def count(self, **tables: DataFrame) -> None:
        """Report the number of rows in each of ``tables``."""
        for name, df in tables.items():
            self._count_beside(name, df.count)

    def _count_beside(self, name: str, count_fn: Callable[[], int]) -> None:
        self._counts[name] = self._side_work.submit(
            inheritable_thread_target(self.spark)(count_fn)
        )

    def catch_up(self) -> None:
        """Wait for pending background tasks, so later steps can use the caches they populate."""
        wait(self._counts.values())

    def export(
        self, name: str, rows: DataFrame, write_fn: Callable[[DataFrame, str], Any]
    ) -> None:
        """Write ``rows`` in a custom format by calling ``write_fn(rows, folder)``."""
        if not self.preview:
            write_fn(rows, self.folder(name))

    def publish(self, tables: TableSet, base: Snapshot) -> TableSet:
        """Atomically publish ``base`` with ``tables`` replaced, and return the stored tables."""
        if self.preview:
            return tables
        snapshot = write_snapshot(tables, base, self.output_dir, self.job)
        self.report(snapshot=snapshot.version)
        return {name: snapshot.read(name, df.schema) for name, df in tables.items()}

    def enqueue(self, plan: RequestPlan, outbox: str = "outbox") -> None:
        """Enqueue the plan's requests in the outbox, replacing those it supersedes."""
        if not self.preview:
            write_outbox(plan.requests, plan.supersedes, f"{self.output_dir}/{outbox}")

    def report(self, **metrics: Any) -> None:
        """Log ``metrics`` and add them to the run's report."""
        self.figures.update(metrics)
        log.info("%s: %s", self.job, metrics)

    def quarantine(self, pages: DataFrame) -> None:
        """Deduplicate and quarantine the parsed replies or pages that are unusable."""
        self.set_aside("quarantine", unusable(pages).distinct())

    def read_replies(
        self,
        api_replies: DataFrame,
        *resources: str,
        once: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Parse and cache the replies of ``resources`` for this run, and quarantine unusable ones.

        With ``strict``, a missing listing or page fails the run before it writes anything.
        """
        parsed = parse_replies(api_replies, *resources, once=once)
        body_if_unusable = F.when(F.col("entries").isNull(), F.col("body"))
        replies = self.reuse(parsed.withColumn("body", body_if_unusable))
        if strict:
            require_complete_listings(replies, resources)
        self.quarantine(replies)
        return replies
