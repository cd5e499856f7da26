"""Id range filters for Parquet predicate pushdown and data skipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128
_BUCKET_BITS = 12


def build_id_range_filter(rows: DataFrame, column: str, min_gap: float = 0) -> Column:
    """Build a predicate of at most MAX_RANGES ranges covering the ``column`` values in ``rows``.

    Ranges are split at the widest gaps, so an outlier adds only its own value. A gap is excluded
    only if it spans at least the fraction ``min_gap`` of the overall value range.
    """
    min_max = [F.min(column), F.max(column)]
    min_id, max_id = rows.agg(*min_max).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(column, max(0, (max_id - min_id).bit_length() - _BUCKET_BITS))
    _, lows, highs = zip(
        *sorted(rows.dropna(subset=column).groupBy(bucket).agg(*min_max).collect())
    )
    gap_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    split_indices = [
        i for i in gap_indices if lows[i] - highs[i - 1] >= min_gap * (max_id - min_id)
    ]
    starts = [0, *sorted(split_indices[: MAX_RANGES - 1])]
    ranges = [
        (lows[start], highs[stop - 1]) for start, stop in zip(starts, [*starts[1:], 0])
    ]
    return F.expr(_build_ranges_sql(column, ranges))


def _build_ranges_sql(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build a balanced OR tree of range predicates to avoid deep recursion in Spark and Parquet."""
    if len(ranges) == 1:
        return f"`{column}` >= {ranges[0][0]} AND `{column}` <= {ranges[0][1]}"
    middle = len(ranges) // 2
    return f"({_build_ranges_sql(column, ranges[:middle])}) OR ({_build_ranges_sql(column, ranges[middle:])})"
