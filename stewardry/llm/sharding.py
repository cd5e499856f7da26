"""Deterministic shuffling into evenly sized shards, using only DataFrame functions.

Rows are numbered in key order, and a seeded Feistel network permutes the row numbers (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002). Shard and slot are the remainder and
quotient of the permuted index, so a row's location can be computed from its row number.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import Keys, as_list, alias_columns
from stewardry.frames.ordered import number_rows
from stewardry.functions.logic import let
from stewardry.llm.rows import integer_divide, require_positive

_FEISTEL_STEPS = 8


def permute(index: Column, count: int, seed: int) -> Column:
    """Apply a pseudorandom permutation of ``[0, count)``, determined by ``seed``, to ``index``.

    The Feistel network permutes a rectangular domain that exceeds ``count`` by fewer than
    ``sqrt(count) + 1`` values. Out-of-range results are re-encrypted (cycle walking). Each
    out-of-range value is visited at most once, which gives an exact bound on the iterations.
    """
    height = isqrt(max(count, 1) - 1) + 1
    width = -(-max(count, 1) // height)
    excess = height * width - count

    def feistel_round(value: Column, round_index: Column) -> Column:
        left = integer_divide(value, width)
        right = value % width
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_index, right), F.lit(height)
        )
        return right * height + (left + round_hash) % height

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(_FEISTEL_STEPS))), value, feistel_round)

    def cycle_walk(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(excess)),
            value,
            lambda acc, _: F.when(acc < count, acc).otherwise(encrypt(acc)),
        )

    return let(
        encrypt(index.cast("long")),
        lambda x: F.when(x < count, x).otherwise(cycle_walk(x)),
    )


def assign_shards(df: DataFrame, key: Keys, shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are contiguous.

    The result depends only on the ``key`` values and ``seed``, not on input order or partitioning.
    Every row gets a unique position, even with a null or duplicate key, but rows with equal keys
    may swap positions between runs. Existing ``shard`` or ``slot`` columns are replaced, all others
    pass through, and empty input gives empty output. ``df`` is scanned four times (three of them
    for the key only), so materialize it first if it is expensive to compute.
    """
    require_positive(shards=shards)
    row_count, position = df.count(), F.col("place")
    keyed_df = df.select(
        *alias_columns(all=F.lit(True), key=F.struct(*as_list(key)), row=F.struct("*"))
    )
    sharded_row = (
        F.col("row")
        .withField("shard", (position % shards).cast("int"))
        .withField("slot", integer_divide(position, shards))
    )
    return (
        number_rows(keyed_df, "all", "key", "number", total=row_count)
        .withColumn("place", permute(F.col("number") - 1, row_count, seed))
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
