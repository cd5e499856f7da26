"""Row-level helpers shared by several operators. All transformations run inside the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import (
    BLOOM_FILTER_BITS,
    flag_possible_matches,
    alias_columns,
)
from stewardry.storage import materialize


def require_positive(**settings: float) -> None:
    """Raise ``InvalidSetting`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise InvalidSetting(f"{name} must be above 0, not {value}")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 bytes of :func:`text_or_empty`."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique.

    The key is a struct because structs with null fields still compare equal in a join.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def drop_duplicate_rows(
    docs: DataFrame, duplicates: DataFrame, sieve_bits: int = BLOOM_FILTER_BITS
) -> DataFrame:
    """Drop duplicate rows from ``docs``, preserving all columns.

    ``duplicates`` contains the row ``key`` of every row that has a duplicate, and a ``kept`` flag.
    Keys with rows to drop are broadcast as a Bloom filter of ``sieve_bits`` bits. Only rows that
    match the filter are shuffled for an exact check; all others skip the shuffle.

    Rows with the same id and text are deduplicated within each task before the shuffle. Their other
    columns break ties, so the result is deterministic.
    """
    require_positive(sieve_bits=sieve_bits)
    is_kept = F.col("kept")
    is_candidate = F.col("contested")
    duplicate_keys = materialize(
        duplicates.groupBy("key")
        .agg(*alias_columns(kept=F.max(is_kept), rows=F.count("*")))
        .filter(~is_kept | (F.col("rows") > 1))
    )
    # Match the key types exactly so the join can reuse the window's shuffle.
    key = row_key().cast(duplicate_keys.schema["key"].dataType)
    keyed = docs.select(*alias_columns(key=key, row=F.struct("*")))
    flagged = flag_possible_matches(
        keyed, duplicate_keys, "key", "contested", sieve_bits
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = (
        flagged.filter(is_candidate)
        .withColumn("turn", F.row_number().over(dedup_window))
        .filter(F.col("turn") == 1)
        .join(duplicate_keys.filter(~is_kept), "key", "left_anti")
    )
    return (
        flagged.filter(~is_candidate)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
