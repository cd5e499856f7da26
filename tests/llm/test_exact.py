"""Test exact deduplication against a reference implementation that groups by full text."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stewardry.llm import exact
from stewardry.llm.exact import drop_exact_duplicates, find_exact_duplicates
from stewardry.llm.queries import exact_copies
from stewardry.storage import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_query_matches_sql,
    make_edge_case_docs,
    make_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, sample_dir


def reference_deduplicate(docs):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (doc[0] is not None, doc[0]), reverse=True
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    for members in groups.values():
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, text


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        exact, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    docs = enumerate(["head Éa", "HEAD ÉA", "head éa", "tail Éa", "head and more"])
    assert to_multiset(
        find_exact_duplicates(make_df(spark, docs), prefix_chars=4)
    ) == to_multiset(
        [
            (0, 1, 2, False),
            (1, 1, 2, True),
            (2, 2, 1, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ]
    )
    assert to_multiset(
        materialized_dfs[-1].dropna(subset="digest"), "claim.doc_id"
    ) == to_multiset([(0,), (1,), (2,)])
    assert not any(
        "Python" in get_physical_plan(df) or "Arrow" in get_physical_plan(df)
        for df in materialized_dfs
    )


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, docs):
    df = with_conflicting_columns(make_df(spark, docs))
    expected = list(reference_deduplicate(docs))
    assert to_multiset(
        find_exact_duplicates(df, carry={"text": F.col("text")})
    ) == to_multiset(expected)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, *_, is_canonical, text in expected
        if is_canonical
    )


def test_finds_duplicates_with_skew_and_saturated_prefilter(spark, large_data_plans):
    docs = [(n, "hot" if n % 3 == 0 else f"text {n % 400}") for n in range(600)]
    actual = find_exact_duplicates(make_df(spark, docs), sieve_bits=3)
    assert to_multiset(actual) == to_multiset(
        row[:4] for row in reference_deduplicate(docs)
    )


def test_deduplication_shuffles_text_once(spark, large_data_plans):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(drop_exact_duplicates(docs))
    assert len(re.findall(r"Exchange\nInput .*\b(?:text|row)#", plan)) == 1


def test_unique_rows_are_not_shuffled(spark, large_data_plans):
    id_col = F.col("id")
    docs = spark.range(300, numPartitions=3).select(
        id_col.alias("doc_id"),
        F.greatest(id_col, F.lit(9)).cast("string").alias("text"),
    )
    deduped_df = drop_exact_duplicates(docs).select(
        "doc_id", F.spark_partition_id().alias("task")
    )
    assert to_multiset(deduped_df) == to_multiset((n, n // 100) for n in range(9, 300))


def test_drops_duplicates_with_saturated_prefilter(spark, large_data_plans):
    deduped_df = drop_exact_duplicates(
        make_df(spark, make_edge_case_docs()), sieve_bits=1
    )
    expected = reference_deduplicate(make_edge_case_docs())
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, text) for doc_id, *_, is_canonical, text in expected if is_canonical
    )


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, exact_copies, "documents", sample_dir("sf0.01"))
