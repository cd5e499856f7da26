"""Input size estimation and hot key detection.

Sampling only affects how rows are partitioned. It never changes a result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Sample one in every ROWS_PER_DRAW rows, capped at the larger of MAX_SAMPLES in total and
# SAMPLES_PER_TASK per shuffle partition.
ROWS_PER_DRAW = 2_000
MAX_SAMPLES = 10_000
SAMPLES_PER_TASK = 8
# A key is hot if it reaches both this sample count and this fraction of an average task's rows.
HOT_KEY_SAMPLE_THRESHOLD = 4
HOT_SHARE_OF_TASK = 0.5

# Target number of rows or groups per task in a full-table join or aggregation.
ROWS_PER_TASK = 400_000

_COLLECTING_TASKS = 8

# Minimum and full task sizes, in stored bytes, for expensive per-row operations.
_MIN_TASK_BYTES = 512 * 2**10
_FULL_TASK_BYTES = 128 * 2**20


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return rows.sparkSession._jconf.numShufflePartitions()


def estimate_num_partitions(*tables: DataFrame) -> int | None:
    """Estimate the partition count for materialized ``tables``, or return None if one is enough.

    Adaptive query execution only coalesces the session's partitions, based on compressed size.
    Relying on it alone would let per-task memory usage grow with table size.
    """
    num_partitions = math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(num_partitions, cores) if num_partitions > 1 else None


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions; a no-op if ``tasks`` is unset."""
    return rows.repartition(tasks, *keys) if tasks else rows


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition input from a few compact files to parallelize parsing or scanning.

    Input with enough files or bytes to utilize the cluster is returned unchanged.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(rows)
    tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes < cores * _FULL_TASK_BYTES
        and 0 < 2 * len(rows.inputFiles()) <= tasks
    ):
        return rows.repartition(tasks)
    return rows


@dataclass(frozen=True)
class HotKeys:
    """Sampled ``(fingerprint, detail)`` rows for the detected hot keys."""

    draws: Sequence[Row] = ()

    def __bool__(self) -> bool:
        return bool(self.draws)

    @property
    def most_draws(self) -> int:
        """The sample count of the most frequent key."""
        return max(Counter(sample.fingerprint for sample in self.draws).values())

    @property
    def has_hot_copies(self) -> bool:
        """Whether any ``(fingerprint, detail)`` pair has enough duplicates to be hot itself."""
        return any(
            count >= HOT_KEY_SAMPLE_THRESHOLD for count in Counter(self.draws).values()
        )

    def include(self, fingerprint: str) -> Column:
        """Build a predicate that checks whether the ``fingerprint`` column matches a hot key."""
        in_list = ", ".join(
            map(str, sorted({sample.fingerprint for sample in self.draws}))
        )
        return F.expr(f"{fingerprint} IN ({in_list})")


def find_hot_keys(
    rows: DataFrame,
    fingerprint: Column,
    detail: Column | None = None,
    total: int | None = None,
) -> HotKeys:
    """Detect hot keys by sampling ``rows`` in a single pass.

    ``fingerprint`` is the key hash, and ``detail`` is an extra value stored with each sample.
    Passing the ``total`` row count lets even a small table yield enough samples for all tasks.
    """
    tasks = get_shuffle_partitions(rows)
    min_fraction = min(1.0, SAMPLES_PER_TASK * tasks / total) if total else 0.0
    samples = (
        rows.sample(fraction=max(1 / ROWS_PER_DRAW, min_fraction), seed=0)
        .select(fingerprint.alias("fingerprint"), F.lit(detail).alias("detail"))
        .repartition(_COLLECTING_TASKS)
        .orderBy(F.rand(0))
        .limit(max(MAX_SAMPLES, SAMPLES_PER_TASK * tasks))
        .collect()
    )
    key_counts = Counter(sample.fingerprint for sample in samples)
    threshold = max(HOT_KEY_SAMPLE_THRESHOLD, HOT_SHARE_OF_TASK * len(samples) / tasks)
    return HotKeys(
        [sample for sample in samples if key_counts[sample.fingerprint] >= threshold]
    )
