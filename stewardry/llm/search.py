"""Exact top-k inner product search, using one ball tree per shard of vectors.

Shards are searched in rounds of exponentially increasing size. After each round, every query's
current k-th score is passed to the remaining shards as a lower bound. They use it to prune from the
root node and return only hits that meet it, so the number of hits to merge scales with the number
of rounds rather than shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.frames.keyed import alias_columns, union_by_name
from stewardry.frames.skew import get_shuffle_partitions
from stewardry.llm.ball_tree import LOWEST, ShardIndex
from stewardry.llm.rows import require_positive
from stewardry.storage import materialize

_WAVE_GROWTH = 8


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    is_valid = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_valid, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 2**14,
    block_rows: int = 2**14,
) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need a ``vec_id`` and an
    integer array ``vector``; other columns are ignored. Each task holds one shard of about
    ``shard_rows`` candidates and one block of about ``block_rows`` queries.

    Ties go to the smaller id, and candidates with the query's own id are excluded. Rows with a null
    id or vector are dropped. Duplicate rows count separately, both as queries and as candidates.
    Short vectors are zero-padded, and scores are clamped to the 64-bit range. If either input is
    empty, the result is empty.
    """
    require_positive(k=k, shard_rows=shard_rows, block_rows=block_rows)
    candidates, num_shards = _assign_buckets(candidates, "shard", shard_rows)
    queries, num_blocks = _assign_buckets(queries, "block", block_rows)
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    )

    def replicate_and_group(df: DataFrame, bucket_col: str, start: int, stop: int):
        replicated = df.withColumn(
            bucket_col, F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
        )
        # Use a fixed partition count because these tasks are CPU-heavy relative to their input size.
        partitioned = replicated.repartition(
            get_shuffle_partitions(df), "shard", "block"
        )
        return partitioned.groupBy("shard", "block")

    best_hits, num_searched = [], 0
    bounded_queries = queries.withColumn("floor", F.lit(LOWEST))
    while num_searched < num_shards:
        stop = min(num_shards, max(1, num_searched * _WAVE_GROWTH))
        round_candidates = candidates.filter(
            F.col("shard").between(num_searched, stop - 1)
        ).drop("serial")
        hits = (
            replicate_and_group(round_candidates, "block", 0, num_blocks)
            .cogroup(replicate_and_group(bounded_queries, "shard", num_searched, stop))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k),
                "serial long, query_id long, vec_id long, score long",
            )
        )
        ranked = materialize(
            union_by_name(*best_hits, hits)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        min_scores = ranked.filter(F.col("rank") == k).select(
            "serial", F.col("score").alias("floor")
        )
        best_hits = [ranked]
        num_searched = stop
        bounded_queries = queries.join(min_scores, "serial", "left")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Assign valid rows to buckets of about ``bucket_size`` rows, independently of their values."""
    typed_cols = alias_columns(
        vec_id=F.col("vec_id").cast("long"), vector=F.col("vector").cast("array<long>")
    )
    valid_df = materialize(
        df.select(*typed_cols)
        .dropna()
        .withColumn("serial", F.monotonically_increasing_id())
    )
    num_buckets = max(1, -(-valid_df.count() // bucket_size))
    return (
        valid_df.withColumn(bucket_col, F.pmod(F.hash("serial"), F.lit(num_buckets))),
        num_buckets,
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_idx, vec_ids, scores = np.empty((3, 0), np.int64)
    if len(shard) and len(block):
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, block)
        )
        index = ShardIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim))
        min_scores = block["floor"].fill_null(LOWEST).to_numpy()
        queries = _to_matrix(block["vector"], dim)
        query_idx, vec_ids, scores = index.search(
            block["vec_id"].to_numpy(), queries, min_scores, k
        )
    query_keys = block.select(["serial", "vec_id"]).take(query_idx)
    return pa.table(
        [*query_keys.columns, vec_ids, scores],
        ["serial", "query_id", "vec_id", "score"],
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    is_present = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(is_present.shape, np.int64)
    matrix[is_present] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix
