"""Joins and aggregations that handle key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.frames.skew import repartition_by_keys, find_hot_keys, is_broadcastable
from stewardry.functions.logic import holds

Keys = str | Sequence[str]

# Size of the broadcast Bloom filter, regardless of the number of keys.
BLOOM_FILTER_BITS = 2**26

_SALT_TYPES = ("bigint", "timestamp_ntz")


def as_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literal values."""
    return spark.range(1, numPartitions=1)


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be computed only once per row, such as parsed JSON.

    Spark inlines a regular column's expression into every filter that references it, but does not
    inline the output of a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def latest_per_key(rows: DataFrame, keys: Keys, order: Keys) -> DataFrame:
    """Return the row with the highest ``order`` value for each key, ranking nulls lowest.

    Partial aggregation keeps one candidate per key, so a hot key shuffles only one row per task.
    """
    keys = as_list(keys)
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    latest = F.max_by(payload, F.struct(*as_list(order)))
    return rows.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    *,
    probe: bool | DataFrame = True,
    tasks: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Uses a regular join if either side is broadcastable, and otherwise salts the hot keys in
    ``rows``. Detecting them requires a scan of ``rows``, or of a cheaper ``probe`` DataFrame with
    the same keys. If that would recompute an aggregation, set ``probe=False`` to rely on adaptive
    query execution (AQE). AQE uses compressed partition sizes, so it detects skew from distinct
    rows but not from duplicates. ``tasks`` sets the minimum task count for a shuffle join.
    """
    keys = as_list(keys)
    if is_broadcastable(table) or is_broadcastable(rows):
        joined = rows.join(table, keys, how)
    else:
        joined = _salted_join(rows, table, keys, how, probe, tasks)
    added_cols = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*rows.columns, *added_cols)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    probe: bool | DataFrame,
    tasks: int | None,
) -> DataFrame:
    """Join on ``keys`` and a ``_lane`` salt, with many values per hot key and one per other key.

    The salt helps even with a single value: AQE only splits a skewed join when each side has its
    own shuffle, which a ``table`` just aggregated by the unsalted keys would not have.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    left = rows.withColumn("_lane", key_hash)
    right = table.withColumn("_lane", key_hash)
    if probe and (
        hot_keys := find_hot_keys(rows if probe is True else probe, key_hash)
    ):
        num_salts = F.when(hot_keys.include("_lane"), hot_keys.most_draws).otherwise(1)
        left = left.withColumn(
            "_lane", F.col("_lane").bitwiseXOR(F.pmod(_salt(rows, keys), num_salts))
        )
        right = (
            right.withColumn("_offset", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .withColumn("_lane", F.col("_lane").bitwiseXOR(F.col("_offset")))
            .drop("_offset")
        )
    join_keys = ["_lane", *keys]
    return (
        repartition_by_keys(left, join_keys, tasks)
        .join(repartition_by_keys(right, join_keys, tasks), join_keys, how)
        .drop("_lane")
    )


def _salt(rows: DataFrame, keys: list[str]) -> Column:
    """Build a salt that varies within a key and is stable across task retries.

    The first non-key id or timestamp column usually suffices. Adding the partition id also
    distributes exact duplicates.
    """
    salt_cols = [
        name for name, dtype in rows.dtypes if dtype in _SALT_TYPES and name not in keys
    ]
    partition_id = F.spark_partition_id().cast("long")
    return partition_id + F.hash(salt_cols[0]) if salt_cols else partition_id


def flag_matches(
    rows: DataFrame,
    members: DataFrame,
    keys: Keys,
    flag_col: str,
    *,
    probe: bool = True,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``members``."""
    member_keys = (
        members.select(*as_list(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(rows, member_keys, keys, probe=probe).withColumn(
        flag_col, holds(flag_col)
    )


def only_in(
    rows: DataFrame, members: DataFrame, keys: Keys, *, probe: bool = True
) -> DataFrame:
    """Return rows whose key exists in ``members`` (left semi join)."""
    return lookup(
        rows, members.select(*as_list(keys)).distinct(), keys, "left_semi", probe=probe
    )


def anti_join(
    rows: DataFrame,
    members: DataFrame,
    keys: Keys,
    *,
    probe: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Return rows whose key is null or does not exist in ``members``."""
    member_keys = members.select(*as_list(keys)).distinct()
    return lookup(rows, member_keys, keys, "left_anti", probe=probe, tasks=tasks)


def flag_possible_matches(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    num_bits: int = BLOOM_FILTER_BITS,
    *,
    bits_per_key: int = 1,
) -> DataFrame:
    """Approximate :func:`flag_matches` without shuffling ``rows``, allowing false positives.

    Member keys are broadcast as a Bloom filter of at most ``num_bits / 64`` rows. The false
    positive rate is roughly the member count divided by ``num_bits``. Slightly increasing
    ``bits_per_key`` lowers it substantially, as long as the bitmap stays sparse.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    bit_index = F.pmod(key_hash, F.lit(num_bits))
    word_index = F.shiftright(bit_index, 6).alias("_word")
    positions = [
        bit_index,
        *(F.shiftrightunsigned(key_hash, 64 - 6 * n) for n in range(1, bits_per_key)),
    ]
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [
            F.call_function("shiftleft", one, (position % 64).cast("int"))
            for position in positions
        ],
    )
    bitmap = members.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    return (
        rows.select("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(flag_col, holds(F.col("_bits").bitwiseAND(mask) == mask))
        .drop("_word", "_bits")
    )


def bloom_prefilter(
    table: DataFrame, members: DataFrame, key: str, *, bits_per_key: int = 1
) -> DataFrame:
    """Bloom-filter a large ``table`` to drop most rows with no match in a small ``members`` set."""
    flagged = flag_possible_matches(
        table, members, key, "_possible", bits_per_key=bits_per_key
    )
    return flagged.filter("_possible").drop("_possible")


def membership(keys: Keys, tasks: int | None = None, /, **dfs: DataFrame) -> DataFrame:
    """Return one row per key in any of ``dfs``, with a boolean membership column for each input.

    Supports any combination of set intersections and differences with one pre-aggregated shuffle.
    Duplicates are ignored and null keys compare equal. For unique ids, pre-aggregation holds all of
    a file's ids in memory for no benefit; pass ``tasks`` to shuffle before aggregating.
    """
    keys = as_list(keys)
    tagged = [df.select(*keys, F.lit(True).alias(name)) for name, df in dfs.items()]
    grouped = repartition_by_keys(union_by_name(*tagged), keys, tasks).groupBy(*keys)
    return grouped.agg(*[holds(F.max(name)).alias(name) for name in dfs])


def union_survey_and_total(per_survey: DataFrame, total: DataFrame) -> DataFrame:
    """Union a report's per-survey rows and total row, adding ``level`` to distinguish them."""
    return union_by_name(
        per_survey.select(F.lit("survey").alias("level"), "*"),
        total.select(F.lit("total").alias("level"), "*"),
    )
