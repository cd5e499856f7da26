"""Order-dependent transformations that handle skewed groups.

A window partitioned by group would process an entire hot group in one task. Instead, hot groups
are range-partitioned into slices at sampled boundaries. Each slice is windowed separately, and a
small table carries the running aggregate across slices. Other groups use a single slice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import Keys, as_list, alias_columns, union_by_name
from stewardry.frames.skew import find_hot_keys
from stewardry.functions.json_text import LOSSLESS_OPTIONS
from stewardry.functions.logic import let


class _Slices:
    """Range partitioning of a DataFrame's hot groups by sort key."""

    def __init__(
        self,
        rows: DataFrame,
        group_cols: list[str],
        order: list[str],
        total: int | None = None,
    ) -> None:
        self._group, self._order = group_cols, order
        self._fingerprint = F.xxhash64(*group_cols).alias("_fingerprint")
        self._place = F.struct(self._fingerprint, *order)
        self._place_type = rows.select(self._place).schema[0].dataType
        sort_key_json = F.to_json(self._place, LOSSLESS_OPTIONS)
        self.hot = find_hot_keys(rows, self._fingerprint, sort_key_json, total)

    def divide(self, rows: DataFrame) -> DataFrame:
        """Add a ``_slice`` id that follows the sort order in hot groups and is null elsewhere."""
        slice_id = F.when(
            self.hot.include("_fingerprint"), let(self._place, self._cuts_passed)
        )
        return rows.select("*", self._fingerprint).withColumn("_slice", slice_id)

    def running(
        self,
        rows: DataFrame,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        *,
        descending: bool = False,
    ) -> DataFrame:
        """Add ``_running``, the cumulative ``aggregate`` of ``value`` within each group.

        ``combine`` is the binary equivalent of ``aggregate``, such as ``greatest`` for ``max``.
        """
        direction = F.desc if descending else F.asc

        def accumulate(
            end: int, partition_cols: list[str], order: list[str], column: Column
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        if not self.hot:
            return rows.withColumn(
                "_running", accumulate(0, self._group, self._order, value)
            )

        is_hot = self.hot.include("_fingerprint")
        slice_cols = [*self._group, "_slice"]
        sliced = self.divide(rows)
        # Use a struct as the join key so that null group keys also match.
        slice_key = F.struct(*slice_cols).alias("_piece")
        prefix_aggs = (
            sliced.filter(is_hot)
            .groupBy(*slice_cols)
            .agg(aggregate(value).alias("_total"))
            .select(
                slice_key,
                accumulate(-1, self._group, ["_slice"], F.col("_total")).alias(
                    "_before"
                ),
            )
        )
        partial = F.col("_within")
        prefix = F.col("_before")
        running_agg = F.when(prefix.isNull(), partial).otherwise(
            combine(prefix, partial)
        )
        # `prefix_aggs` has at most one row per boundary plus one per hot group, so the broadcast
        # is less than twice the sample size.
        return (
            sliced.select(
                "*",
                slice_key,
                accumulate(0, slice_cols, self._order, value).alias("_within"),
            )
            .join(F.broadcast(prefix_aggs), "_piece", "left")
            .select(*rows.columns, running_agg.alias("_running"))
        )

    def _cuts_passed(self, sort_key: Column) -> Column:
        """Count the sampled boundaries at or before ``sort_key`` using binary search."""
        samples_json = F.lit(
            "[" + ",".join(sample.detail for sample in self.hot.draws) + "]"
        )
        bounds = F.sort_array(
            F.from_json(samples_json, ArrayType(self._place_type), LOSSLESS_OPTIONS)
        )
        strides = [
            2**power for power in reversed(range(len(self.hot.draws).bit_length()))
        ]

        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.try_element_at(bounds, next_index) <= sort_key, next_index
            ).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)


def number_rows(
    rows: DataFrame, group_cols: Keys, order: Keys, name: str, total: int | None = None
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number in each group, sorted by ``order``.

    ``order`` should be unique within a group, since ties cannot be split across slices.
    ``rows`` is read up to three times, so materialize it first if it is expensive to compute.
    Passing the ``total`` row count, if known, produces more balanced slices.
    """
    return running_sum(rows, group_cols, order, F.lit(1), name, total)


def running_sum(
    rows: DataFrame,
    group_cols: Keys,
    order: Keys,
    amount: Column,
    name: str,
    total: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per group. See :func:`number_rows` for caveats."""
    slices = _Slices(rows, as_list(group_cols), as_list(order), total)
    summed = slices.running(
        rows, amount, F.sum, lambda prefix, partial: prefix + partial
    )
    return summed.withColumnRenamed("_running", name)


def find_slices(rows: DataFrame, group_cols: Keys, order: str) -> _Slices:
    """Sample boundaries for :func:`collect_sorted_lists`. The result's ``hot`` indicates skew."""
    return _Slices(rows, as_list(group_cols), [order])


def collect_sorted_lists(
    rows: DataFrame,
    group_cols: Keys,
    order: str,
    name: str,
    *,
    slices: _Slices | None = None,
) -> DataFrame:
    """Collect each group's non-key columns into the array ``name``, in ascending ``order``.

    A hot group's slices are sorted in parallel, so the final task only concatenates them in order.
    To skip sampling, pass ``slices`` computed from rows with the same groups and ordering.
    """
    group_cols = as_list(group_cols)
    value_cols = [
        column for column in rows.columns if column not in (*group_cols, order)
    ]
    sorted_list = F.sort_array(F.collect_list(F.struct(order, *value_cols))).alias(name)
    slices = slices or find_slices(rows, group_cols, order)
    if not slices.hot:
        return rows.groupBy(*group_cols).agg(sorted_list)
    merged_list = F.flatten(
        F.sort_array(F.collect_list(F.struct("_slice", name)))[name]
    )
    sorted_runs = slices.divide(rows).groupBy(*group_cols, "_slice").agg(sorted_list)
    return sorted_runs.groupBy(*group_cols).agg(merged_list.alias(name))


def with_batch_no(
    rows: DataFrame, group_cols: Keys, order: Keys, size: int
) -> DataFrame:
    """Add ``batch_no``, which starts at 1 in each group and increments every ``size`` rows."""
    validate_batch_size(size)
    numbered = number_rows(rows, group_cols, order, "batch_no")
    return numbered.withColumn("batch_no", F.expr(f"(batch_no - 1) div {size:d} + 1"))


def split_into_batches(
    rows: DataFrame, group_cols: Keys, value: str, size: int
) -> DataFrame:
    """Sort each group's values and split them into arrays of ``size``; the last may be smaller.

    Returns the group columns, ``batch_no`` and ``batch``.
    """
    group_cols = as_list(group_cols)
    return (
        with_batch_no(rows.select(*group_cols, value), group_cols, value, size)
        .groupBy(*group_cols, "batch_no")
        .agg(F.sort_array(F.collect_list(value)).alias("batch"))
    )


def validate_batch_size(size: int) -> None:
    """Raise ``InvalidSetting`` if the batch size is less than 1."""
    if size < 1:
        raise InvalidSetting(f"the batch size must be at least 1, not {size}")


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Keys,
    row_time: str,
    event_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    With ``forward``, match the earliest event at or after that timestamp instead. Event columns
    are null for unmatched rows; null keys and timestamps never match. Rows and events are merged
    in time order, which avoids a many-to-many join regardless of how many share a key.
    """
    keys = as_list(keys)
    value_cols = [name for name in events.columns if name not in (*keys, event_time)]
    events = events.dropna(subset=[*keys, event_time])

    def build_timeline(event_rows: DataFrame) -> DataFrame:
        # For equal timestamps, `_turn` sorts events first and `_tie` lets rows span slices.
        event_cols = alias_columns(
            _time=F.col(event_time),
            _turn=F.lit(forward),
            _event=F.struct(event_time, *value_cols),
        )
        row_cols = alias_columns(
            _time=F.col(row_time),
            _turn=F.lit(not forward),
            _tie=F.xxhash64(*rows.columns),
        )
        return union_by_name(
            event_rows.select(*keys, *event_cols), rows.select("*", *row_cols)
        )

    slices = _Slices(build_timeline(events), keys, ["_time", "_turn", "_tie"])
    if slices.hot.has_hot_copies:
        events = events.distinct()
    aggregate, combine = (F.min, F.least) if forward else (F.max, F.greatest)
    return (
        slices.running(
            build_timeline(events),
            F.col("_event"),
            aggregate,
            combine,
            descending=forward,
        )
        .filter(F.col("_tie").isNotNull())
        .withColumn("_event", F.when(F.col(row_time).isNotNull(), F.col("_running")))
        .select(*rows.columns, "_event.*")
    )
