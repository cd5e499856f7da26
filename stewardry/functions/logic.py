"""Null-safe predicates and helpers for labeling rows by the conditions they satisfy."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column | str) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_live() -> Column:
    """Check whether ``deleted`` is null or false, in a form that allows Parquet filter pushdown."""
    deleted = F.col("deleted")
    return deleted.isNull() | ~deleted


def is_non_empty(col_name: str) -> Column:
    """Check whether a column is neither null nor empty. Whitespace counts as non-empty."""
    return F.col(col_name) != ""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def explode_labels(conditions: Mapping[str, Column]) -> Column:
    """Generate one row for each label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))


def explode_named_values(values: Mapping[str, Column]) -> Column:
    """Generate one two-column (name, value) row for each entry in ``values``."""
    return F.explode(F.map_from_arrays(F.lit(list(values)), F.array(*values.values())))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once even if ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]
