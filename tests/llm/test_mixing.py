"""Test source mixing against exact fractional targets and a sort-based reference sampler."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from stewardry.errors import InvalidSetting
from stewardry.llm.mixing import cycled_weights, fixed_weights, plan_mix
from stewardry.llm.queries import source_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_docs,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, sample_dir

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if size_per_weight * weights[name] > 3 * sizes[name]
            ]
        ):
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets |= {
            source: 3 * sizes[source]
            for source in capped_sources
            if weights.pop(source)
        }
    return targets


def assert_meets_targets(rows, docs):
    word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in docs
    ]
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in rows
    ) == to_multiset(word_counts)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        abs_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert abs_error <= (max(row.size for row in source_rows) + 1) / 2


def test_redistributes_shortfall_from_small_sources(spark):
    docs = [(n, "w", "a") for n in range(88)] + [(n, "w", "b") for n in range(100, 110)]
    docs += [(200, "w w", None), (201, "", "blank")]
    weights = fixed_weights({"a": 1, "b": 1, None: 2, "blank": 5})
    report = plan_mix(make_df(spark, docs, SOURCE_DOCS_SCHEMA), weights).report()
    assert to_multiset(report.groupBy("source", "target").sum("copies")) == to_multiset(
        [("a", 64.0, 64), ("b", 30.0, 30), (None, 6.0, 3), ("blank", 0.0, 0)]
    )


def test_budget_samples_are_nested_and_exact_with_skewed_source(
    spark, large_data_plans
):
    docs = [(n, "word", "hot" if n % 6 else "rare") for n in range(12_000)] + [
        (-1, "x", "unnamed")
    ]
    budgets = (0.1, 0.5, 1.5)
    weights = fixed_weights({"hot": 3, "rare": 1})
    mix = plan_mix(make_df(spark, docs, SOURCE_DOCS_SCHEMA), weights, budgets=budgets)
    sort_keys = dict(mix.measured.select("doc_id", "draw").collect())
    previous = Counter()
    for budget in budgets:
        expected = Counter()
        for source, share in (("hot", 0.75), ("rare", 0.25)):
            sorted_ids = sorted(
                (doc_id for doc_id, _, doc_source in docs if doc_source == source),
                key=sort_keys.get,
            )
            expected.update((sorted_ids * 3)[: round(len(docs) * budget * share)])
        actual = +Counter(dict(mix.report(budget).select("doc_id", "copies").collect()))
        assert actual == expected and previous <= actual
        previous = actual
    with pytest.raises(InvalidSetting):
        mix.report(0.7)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, docs):
    sources = [None, "", "Z", "a", "\N{FULLWIDTH TILDE}", "🙂"]
    docs = [(*doc, random.Random(str(doc)).choice(sources)) for doc in docs]
    df = with_conflicting_columns(make_df(spark, docs, SOURCE_DOCS_SCHEMA))
    mix = plan_mix(df, cycled_weights([1, 2, 3]))
    report = mix.report().collect()
    mixed_df = mix.apply(df)
    assert_meets_targets(report, docs)
    assert mixed_df.columns == df.columns
    assert set(to_multiset(mixed_df)) <= {(*doc, *CONFLICTING_COLUMNS) for doc in docs}
    assert to_multiset(mixed_df, "doc_id", "source") == to_multiset(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )


def test_apply_does_not_sort_or_shuffle_documents(spark):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(plan_mix(docs, cycled_weights([1, 2])).apply(docs))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_query_meets_all_source_targets(spark):
    rows = source_mix(spark, sample_dir("sf0.01")).collect()
    assert_meets_targets(
        rows, read_sample_rows("documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in rows)
