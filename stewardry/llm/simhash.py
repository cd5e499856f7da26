"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated and bucketed by fuzzy key. Candidate pairs in each bucket are verified
by Hamming distance, and matches are grouped into connected components. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.graph import connected_components
from stewardry.frames.keyed import BLOOM_FILTER_BITS, lookup, alias_columns
from stewardry.frames.skew import get_shuffle_partitions
from stewardry.llm.batches import is_run_start, align_batches_to_groups
from stewardry.llm.golay import MAX_DISTANCE, fuzzy_keys
from stewardry.llm.rows import (
    drop_duplicate_rows,
    require_positive,
    row_key,
    text_bytes,
    hash_uniform,
)
from stewardry.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
# Hot keys are detected by sampling this many fingerprints per `part_size` fingerprints.
_SAMPLES_PER_PART = 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null binary column, as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    part_size: int = 1024,
) -> DataFrame:
    """Return ``(node, other)`` edges linking fingerprints transitively within ``max_distance`` bits.

    Each task returns a spanning forest instead of all pairs. A hot key, with more than about
    ``part_size`` distinct ``fingerprint`` values, is salted into parts. Every pair of parts is
    compared in its own cell, so the sampling used to detect hot keys never affects the result.
    """
    require_positive(part_size=part_size)
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InvalidSetting(
            f"the bit distance must be 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    # Pin the partition count, because this narrow table is about to grow 50x.
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints_df))
    )

    def with_fuzzy_keys(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_explode_fuzzy_keys, "key long, fingerprint long")

    samples_per_part = min(_SAMPLES_PER_PART, part_size)
    hot_keys_df = materialize(
        with_fuzzy_keys(
            distinct_df.filter(
                hash_uniform("fingerprint") < samples_per_part / part_size
            )
        )
        .groupBy("key")
        .agg(F.ceil(F.count("*") / samples_per_part).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_salt = F.col("other")
    cell_id = F.xxhash64("key", F.least(salt, other_salt), F.greatest(salt, other_salt))
    return (
        lookup(with_fuzzy_keys(distinct_df), hot_keys_df, "key")
        .fillna({"parts": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(cell_id.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_verify_cells, max_distance), "node long, other long")
    )


def find_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    in the component. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows get the same result. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input gives empty output.
    """
    members_df, canonical_df = _find_components(docs_df, shingle_words, max_distance)
    component_ids_df = canonical_df.select(
        "component", F.col("leader.doc_id").alias("component_id")
    )
    return lookup(members_df, component_ids_df, "component").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bloom_filter_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per :func:`find_near_duplicates` component.

    ``bloom_filter_bits`` only affects how many texts are shuffled. Allow about ten per dropped row.
    """
    members_df, canonical_df = _find_components(docs_df, shingle_words, max_distance)
    duplicates_df = lookup(
        members_df, canonical_df.filter(F.col("size") > 1), "component", "inner"
    )
    return drop_duplicate_rows(
        docs_df,
        duplicates_df.withColumn("kept", F.col("key") == F.col("leader")),
        bloom_filter_bits,
    )


def _find_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, fingerprint and ``component``, and each component's canonical key."""
    require_positive(shingle_words=shingle_words)
    fingerprints_df = materialize(
        docs_df.select(
            *alias_columns(
                key=row_key(), fingerprint=fingerprint(text_bytes(), shingle_words)
            )
        )
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance)
    )
    members_df = materialize(
        lookup(
            fingerprints_df,
            components_df.toDF("fingerprint", "component"),
            "fingerprint",
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    return members_df, members_df.groupBy("component").agg(
        *alias_columns(leader=canonical_key, size=F.count("*"))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each cell, vectorized across all cells in a batch."""
    for batch in align_batches_to_groups(batches, "cell"):
        is_cell_start = is_run_start(batch["cell"].to_numpy())
        candidates = batch.filter(~(is_cell_start & np.append(is_cell_start[1:], True)))
        cell_ids = candidates["cell"].to_numpy()
        fingerprints = candidates["fingerprint"].to_numpy()
        cell_ends = np.searchsorted(cell_ids, cell_ids, "right")
        bits = fingerprints.view(np.uint64)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        row_indices = np.arange(len(cell_ids))
        for offset in count(1):
            row_indices = row_indices[row_indices + offset < cell_ends[row_indices]]
            if not len(row_indices):
                break
            matches = row_indices[
                np.bitwise_count(bits[row_indices] ^ bits[row_indices + offset])
                <= max_distance
            ]
            _union_sets(roots, node_indices[matches], node_indices[matches + offset])
        is_linked = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_linked], "other": nodes[roots][is_linked]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths to each set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
