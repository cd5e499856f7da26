"""Parquet-backed state tables for streaming jobs.

Arbitrarily late rows are accepted, so a watermark could never evict streaming state. State is
therefore stored in Parquet, where it uses no executor memory and hot keys are pre-aggregated as in
any batch job.

Each batch adds a delta directory instead of rewriting the table, and deltas are merged on read.
Whenever FAN_IN directories each cover the same number of batches, they are compacted into one. Both
the directory count and write amplification therefore grow only logarithmically.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.concurrency import run_concurrently
from stewardry.errors import PublishConflict
from stewardry.snapshots import Draft, open_snapshot

FAN_IN = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _sort_by_day(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("day")


@dataclass(frozen=True)
class StoredTable:
    """A state table whose ``merge`` function reduces it to one row per key; append-only by default.

    ``merge`` must preserve the columns and be independent of how rows are batched or ordered.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = _identity


class Store:
    """The state tables of one stream, committed atomically once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._snapshot = open_snapshot(spark, root)
        self._settings = self._snapshot.notes.get("settings")
        self._changes: dict[StoredTable, DataFrame] = {}
        self._cached: list[DataFrame] = []

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed batch."""
        return self._snapshot.notes.get("batch_id")

    def require_settings(self, settings: Mapping[str, str]) -> None:
        """Raise if ``settings`` differ from those used to build the stored tables."""
        if self._settings not in (None, settings):
            raise PublishConflict(
                f"{self._snapshot.root} was built with the settings {self._settings};"
                " repeat them to resume it, or choose a new output folder"
            )
        self._settings = settings

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table as of the last committed batch."""
        rows = self._snapshot.read(table.name)
        return (
            rows if len(self._snapshot.folders[table.name]) == 1 else table.merge(rows)
        )

    def apply(self, batch_id: int, stage_changes: Callable[[], None]) -> None:
        """Commit one batch's changes, skipping replays of batches that are already committed."""
        if self.last_batch is not None and batch_id <= self.last_batch:
            return
        try:
            stage_changes()
            draft = Draft(self._snapshot)
            writes = [
                partial(self._write, draft, *change) for change in self._changes.items()
            ]
            run_concurrently(self._snapshot.spark, writes)
            self._snapshot = draft.commit(
                {"batch_id": batch_id, "settings": self._settings}
            )
        finally:
            self._changes.clear()
            while self._cached:
                self._cached.pop().unpersist()

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch ends."""
        self._cached.append(rows.persist())
        return rows

    def upsert(self, table: StoredTable, rows: DataFrame) -> None:
        """Stage ``rows`` to be merged into ``table`` when the batch commits."""
        self._changes[table] = rows

    def first_seen(
        self, seen_table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the distinct ``rows`` with unseen ``keys``, recording the keys in ``seen_table``.

        Duplicates must have the same ``day`` value, because only the batch's days are searched.
        """
        keys = [*keys, "day"]
        new_rows = self.reuse(rows.distinct())
        if seen_table in self._snapshot.folders:
            batch_days = new_rows.agg(F.collect_set("day")).first()[0]
            seen_keys = self._snapshot.read(seen_table).filter(
                F.col("day").isin(batch_days)
            )
            # Semi-join first so a small batch can be broadcast instead of shuffling the seen keys.
            duplicate_keys = seen_keys.join(new_rows, keys, "left_semi")
            new_rows = self.reuse(new_rows.join(duplicate_keys, keys, "left_anti"))
        self.upsert(StoredTable(seen_table, _sort_by_day), new_rows.select(*keys))
        return new_rows

    def _write(self, draft: Draft, table: StoredTable, rows: DataFrame) -> None:
        paths = list(self._snapshot.folders.get(table.name, []))
        # Each base-FAN_IN digit of the version counts one tier's directories; a carry compacts them.
        version = self._snapshot.version + 1
        num_retained = len(paths)
        while version % FAN_IN == 0:
            version = version // FAN_IN
            num_retained = max(0, num_retained - (FAN_IN - 1))
        if paths_to_compact := paths[num_retained:]:
            rows = rows.unionByName(rows.sparkSession.read.parquet(*paths_to_compact))
        draft.write(table.name, table.merge(rows), keep=paths[:num_retained])
