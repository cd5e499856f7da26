"""Test that the Feistel shuffle assigns each row a unique, deterministic position."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stewardry.frames.keyed import union_by_name
from stewardry.llm.queries import shuffled_shards
from stewardry.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import (
    make_edge_case_docs,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, sample_dir, settings


def expected_shard_positions(row_count, shard_count):
    return to_multiset(
        (position % shard_count, position // shard_count)
        for position in range(row_count)
    )


def test_permute_is_bijective_across_domain_sizes(spark):
    sizes = [*range(1, 12), 17, 97, 1023, 1025]
    permuted_dfs = [
        spark.range(0, n, 1, 1).select(F.lit(n), permute(F.col("id"), n, 5))
        for n in sizes
    ]
    result_df = union_by_name(*[df.toDF("count", "image") for df in permuted_dfs])
    assert to_multiset(result_df) == to_multiset(
        (size, index) for size in sizes for index in range(size)
    )


def test_consecutive_ids_spread_uniformly_over_trillion_row_domain(spark):
    size = 10**12 + 7
    permuted = (
        spark.range(size - 4000, size)
        .select(permute(F.col("id"), size, 0))
        .toArrow()[0]
    )
    permuted = permuted.to_numpy()
    assert len(set(permuted)) == 4000 and 0 <= permuted.min() and permuted.max() < size
    assert (
        np.bincount(permuted * 8 // size).min() > 400
        and np.bincount(permuted % 8).min() > 400
    )
    assert abs(np.corrcoef(permuted[:-1], permuted[1:])[0, 1]) < 0.06


def test_positions_depend_on_keys_and_seed_but_not_partitioning(spark):
    docs = [(n if n % 3 else None, f"text {n}") for n in range(500)]
    key_columns = ["doc_id", "text"]
    baseline = to_multiset(assign_shards(make_df(spark, docs), key_columns, 7))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_multiset(
                assign_shards(make_df(spark, docs[::-1]).coalesce(1), key_columns, 7)
            )
            == baseline
        )
    assert (
        to_multiset(assign_shards(make_df(spark, docs), key_columns, 7, seed=1))
        & baseline
    ).total() < 10


def test_position_equals_permuted_key_rank(spark):
    sharded_df = assign_shards(spark.range(0, 9000, 3), "id", 7, seed=4)
    expected_position = permute(F.col("id") / 3, 3000, seed=4)
    assert (
        sharded_df.filter(
            F.col("slot") * 7 + F.col("shard") == expected_position
        ).count()
        == 3000
    )


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, docs):
    docs_df = with_conflicting_columns(make_df(spark, docs))
    sharded_df = assign_shards(docs_df, "doc_id", 5)
    assert sharded_df.columns == docs_df.columns
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert to_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        len(docs), 5
    )


def test_written_shards_are_in_slot_order(spark, tmp_path, large_data_plans):
    write_shards(assign_shards(spark.range(90), "id", 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_query_shards_all_documents_without_python_udfs(spark):
    sharded_df = shuffled_shards(spark, sample_dir("sf0.01"))
    docs = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        (doc_id, len(text) + 8, crc32(text), "rows", None) for doc_id, text in docs
    )
    assert to_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        len(docs), 24
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
