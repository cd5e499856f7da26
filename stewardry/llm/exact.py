"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are grouped by length, then texts of equal length by prefix hash, and only the remaining
duplicate candidates by a hash of the full text. Finding duplicates takes two scans and shuffles no
text.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import (
    BLOOM_FILTER_BITS,
    lookup,
    flag_possible_matches,
    alias_columns,
    union_by_name,
)
from stewardry.llm.rows import (
    drop_duplicate_rows,
    require_positive,
    row_key,
    text_or_empty,
)
from stewardry.storage import materialize


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = 128,
    sieve_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Group texts that are equal ignoring ASCII case, marking each group's largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the
    pass-through expressions over ``docs`` given in ``carry``. Other columns are ignored.

    Null and empty texts form one group. Identical rows are counted separately, and exactly one row
    per group is ``kept``; null ids rank lowest. Empty input produces an empty result.

    ``prefix_chars`` and ``sieve_bits`` only affect how many texts are hashed in full. Allow about
    ten Bloom filter bits per duplicate group; every executor holds the entire filter.
    """
    require_positive(prefix_chars=prefix_chars, sieve_bits=sieve_bits)
    length = F.octet_length(text_or_empty())
    prefix = fold_ascii_case(F.substring(text_or_empty(), 1, prefix_chars))
    rows = docs.select(
        *alias_columns(
            length=length, prefix=F.xxhash64(length, prefix), text=text_or_empty()
        ),
        row_key().alias("key"),
        F.struct("doc_id", *alias_columns(**carry or {})).alias("carried"),
    )

    signatures = materialize(rows.select("length", "prefix"))
    same_length = _flag_duplicate_candidates(
        signatures, signatures, "length", sieve_bits
    ).filter("contested")
    digest = F.unhex(F.sha2(fold_ascii_case(F.col("text")), 256))
    hashed = materialize(
        _flag_duplicate_candidates(rows, same_length, "prefix", sieve_bits).select(
            F.when(F.col("contested"), digest).alias("digest"),
            F.struct("key.*", F.monotonically_increasing_id().alias("serial")).alias(
                "claim"
            ),
            "carried",
        )
    )

    candidates = hashed.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        *alias_columns(winner=F.max("claim"), size=F.count("*"))
    )
    singletons = hashed.filter(F.col("digest").isNull()).withColumns(
        {"winner": F.col("claim"), "size": F.lit(1)}
    )
    return union_by_name(lookup(candidates, groups, "digest"), singletons).select(
        "carried.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("claim.serial") == F.col("winner.serial")).alias("kept"),
        *[F.col("carried")[name].alias(name) for name in carry or {}],
    )


def drop_exact_duplicates(
    docs: DataFrame, *, sieve_bits: int = BLOOM_FILTER_BITS, **settings: int
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    results = find_exact_duplicates(
        docs, carry={"key": row_key()}, sieve_bits=sieve_bits, **settings
    )
    return drop_duplicate_rows(
        docs, results.filter(F.col("group_size") > 1), sieve_bits
    )


def _flag_duplicate_candidates(
    rows: DataFrame, signatures: DataFrame, key: str, num_bits: int
) -> DataFrame:
    """Add a ``contested`` flag that is true where ``key`` occurs more than once in ``signatures``.

    False positives are harmless: they just proceed to the next, stricter comparison.
    """
    duplicate_keys = signatures.groupBy(key).count().filter(F.col("count") > 1)
    return flag_possible_matches(rows, duplicate_keys, key, "contested", num_bits)
