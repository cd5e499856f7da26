"""Test top-k search against a brute-force comparison of all pairs."""

import numpy as np
import pytest

from stewardry.llm.ball_tree import HIGHEST, LOWEST, ShardIndex
from stewardry.llm.queries import nearest_vectors
from stewardry.llm.search import top_k
from tests.llm.corpus import assert_query_matches_sql, make_df, with_conflicting_columns
from tests.support import to_multiset, sample_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    valid_candidates = [row for row in candidates if None not in row]
    for query_id, query in (row for row in queries if None not in row):
        scored = sorted(
            (
                -max(LOWEST, min(HIGHEST, sum(a * b for a, b in zip(query, vector)))),
                vec_id,
            )
            for vec_id, vector in valid_candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_top_k_is_exact_across_shards_and_blocks_with_ties(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 3, (3000, 4)).tolist()))
    rows += [(vec_id, [2, 2, 2, 2]) for vec_id in range(3000, 4500)]
    queries_df = make_df(spark, rows[::90], VECTORS_SCHEMA)
    candidates_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k(queries_df, candidates_df, 7, shard_rows=400, block_rows=20)
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows[::90], rows, 7))


def test_handles_nulls_duplicates_mismatched_dimensions_and_overflow(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [5, 5]),
        (2, None),
        (None, [9, 9]),
        (3, []),
        (4, [-3]),
    ]
    rows += [
        (5, [2**31 + 1, 1, 7]),
        (6, [2**31 + 3, 0]),
        (7, [2**62, 2**62]),
        (8, [-(2**62), 0]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    assert to_multiset(top_k(vectors_df, vectors_df, 10)) == to_multiset(
        reference_top_k(rows, rows, 10)
    )


@pytest.mark.parametrize("queries, candidates", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_candidates_return_no_results(spark, queries, candidates):
    assert top_k(
        make_df(spark, queries, VECTORS_SCHEMA),
        make_df(spark, candidates, VECTORS_SCHEMA),
        3,
    ).isEmpty()


def test_bounds_prune_most_of_clustered_shard_and_shared_threshold_prunes_all():
    rng = np.random.default_rng(1)
    centers = rng.integers(-1000, 1000, (32, 8))
    vectors = np.repeat(centers, 256, axis=0) + rng.integers(-9, 9, (8192, 8))
    index = ShardIndex(np.arange(8192), vectors)
    query_ids = np.array([-1])

    *_, scores = index.search(query_ids, centers[:1], np.array([LOWEST]), 5)
    assert scores.tolist() == sorted(vectors @ centers[0], reverse=True)[:5]
    assert (scored_count := index.scored) < len(vectors) / 3
    assert (
        index.search(query_ids, centers[:1], scores[:1] * 9, 5).size == 0
        and index.scored == scored_count
    )


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, nearest_vectors, "embeddings", sample_dir("sf0.1"))


def test_query_rounds_down_and_excludes_invalid_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0]),
        (100, [nan, 1.0]),
        (3, [-inf, 0.0]),
        (4, None),
    ]
    embeddings_df = make_df(
        spark, [*rows, (200, [None, 1.0])], "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert to_multiset(nearest_vectors(spark, str(tmp_path))) == to_multiset(
        [(0, 1, 1, 1024 * 512 - 1024)]
    )
