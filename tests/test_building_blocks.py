"""Test generic operators against brute-force results and check partition balance under key skew."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from stewardry.frames import graph, keyed, ordered, ranges, skew
from stewardry.storage import materialize
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    to_multiset,
    get_physical_plan,
    settings,
)


@pytest.fixture(params=["small", "large"])
def table(request, spark):
    """Return a materialized DataFrame factory, parametrized over small- and large-data plans."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


def max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_rows(spark):
    """Yield 600,000 rows, a third with key 0, using 16 shuffle partitions and no broadcast joins."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(0, 600_000, 1, 32).select(key, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(table, how):
    rng = Random(1)
    df = table(
        [(rng.choice([None, 1, 1, rng.randrange(40)]), "same") for _ in range(600)],
        "key long, x string",
    )
    lookup_df = table(
        [(None, 0), (1, 1), (1, 2), *[(key, key) for key in range(2, 20)]],
        "key int, y int",
    )
    assert to_multiset(keyed.lookup(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_key_with_duplicate_rows(hot_rows):
    keys_df = hot_rows.select("key")
    totals = keys_df.groupBy("key").count().toDF("key", "total")
    assert max_partition_share(keys_df.join(totals, "key")) > 1 / 3
    assert max_partition_share(keyed.lookup(keys_df, totals, "key", "inner")) < 1 / 8


def test_lookup_distributes_hot_key_from_single_partition(hot_rows):
    joined = keyed.lookup(
        hot_rows.coalesce(1), hot_rows.groupBy("key").count(), "key", "inner"
    )
    assert max_partition_share(joined) < 1 / 8


def test_aqe_splits_hot_key_with_distinct_rows_when_probe_is_disabled(spark, hot_rows):
    totals = hot_rows.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        joined = (
            keyed.lookup(hot_rows, totals, "key", probe=False)
            .groupBy("key")
            .sum("count", "id")
        )
        joined.toArrow()
    assert "skew=true" in get_physical_plan(joined)


def test_hot_key_sample_is_bounded(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_DRAW", 2)
    assert 0 < len(skew.find_hot_keys(hot_rows, F.col("key")).draws) <= skew.MAX_SAMPLES


def test_hot_key_sample_scales_with_partition_count_to_detect_mild_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_DRAW", 1)
    key = F.when(F.col("id") < 3000, F.col("id") % 50).otherwise(F.col("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = skew.find_hot_keys(spark.range(400_000), key)
    assert {sample.fingerprint for sample in hot_keys.draws} == set(range(50))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 500_000, 1000).select(F.col("id").cast("int"))
    retained_ids = {
        row.id
        for row in keyed.bloom_prefilter(spark.range(500_000), keys_df, "id").collect()
    }
    assert retained_ids >= set(range(0, 500_000, 1000)) and len(retained_ids) < 520


@pytest.mark.parametrize(
    ("ids", "most_covered"),
    [
        ([7, *range(90_000, 90_100), None], 101),
        (range(0, 100_000, 50), 100_000),
        ([None], 0),
    ],
    ids=["one stray", "scattered", "none"],
)
def test_id_range_filter_covers_all_ids_and_skips_wide_gaps(spark, ids, most_covered):
    range_filter = ranges.build_id_range_filter(
        spark.createDataFrame([(key,) for key in ids], "id long"), "id"
    )
    covered = set(spark.range(100_000).filter(range_filter).toArrow()["id"].to_pylist())
    assert covered >= set(ids) - {None} and len(covered) <= most_covered


def test_id_range_filter_merges_ranges_closer_than_min_gap(spark):
    ids = spark.createDataFrame([(key,) for key in (0, 5, 9, 95, 100)], "id long")
    covered = spark.range(200).filter(
        ranges.build_id_range_filter(ids, "id", min_gap=0.1)
    )
    assert to_multiset(covered) == to_multiset(
        (key,) for key in [*range(10), *range(95, 101)]
    )


def test_collect_sorted_lists_slices_and_reassembles_skewed_group(hot_rows):
    lists = ordered.collect_sorted_lists(hot_rows, "key", "id", "members")
    assert "_slice" in get_physical_plan(lists)
    assert to_multiset(lists.filter("key < 2"), "key", "members.id") == to_multiset(
        [(0, list(range(0, 600_000, 3))), (1, [1])]
    )


def test_latest_per_key_orders_nulls_last_and_keeps_null_payloads(table):
    df = table(
        [("a", None, 9, "x"), ("a", 1, 1, "y"), ("a", 1, 2, None), (None, 5, 5, "z")],
        "k string, t int, n int, v string",
    )
    assert to_multiset(keyed.latest_per_key(df, "k", ["t", "n"])) == to_multiset(
        [("a", 1, 2, None), (None, 5, 5, "z")]
    )


def test_batches_are_contiguous_in_code_point_order(table):
    rng = Random(2)
    groups = {
        name: {"".join(rng.choices('aZé"\\😀￮', k=6)) for _ in range(size)}
        for name, size in [("hot", 700), (None, 90), ("one", 1)]
    }
    df = table(
        [(name, value) for name, members in groups.items() for value in members],
        "g string, v string",
    )
    expected = [
        (name, start // 7 + 1, sorted(members)[start : start + 7])
        for name, members in groups.items()
        for start in range(0, len(members), 7)
    ]
    assert to_multiset(ordered.split_into_batches(df, "g", "v", 7)) == to_multiset(
        expected
    )


def test_number_rows_distributes_skewed_group_across_partitions(hot_rows):
    numbered = ordered.number_rows(hot_rows, "key", "id", "n")
    is_correct = F.col("n") == F.when(F.col("key") == 0, F.col("id") / 3 + 1).otherwise(
        1
    )
    assert numbered.filter(is_correct).count() == 600_000
    assert max_partition_share(numbered.filter(is_correct)) < 1 / 6


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(table, forward):
    rng = Random(3)

    def make_key_time_pairs(count):
        return [
            (
                rng.choice(["hot", "hot", "a", "b", None]),
                rng.choice([None, 50, rng.randrange(900)]),
            )
            for _ in range(count)
        ]

    rows = [
        (*pair, row_id)
        for row_id, pair in enumerate([*make_key_time_pairs(500), ("alone", 1)])
    ]
    events = make_key_time_pairs(400)
    expected = []
    for key, row_time, row_id in rows:
        times = sorted(
            time
            for event_key, time in events
            if key and event_key == key and time is not None
        )
        if row_time is None:
            nearest = []
        elif forward:
            nearest = times[bisect_left(times, row_time) :][:1]
        else:
            nearest = times[: bisect_right(times, row_time)][-1:]
        expected.append((key, row_time, row_id, *(nearest or [None])))
    joined = ordered.as_of_join(
        table(rows, "k string, t int, n int"),
        table(events, "k string, e int"),
        "k",
        "t",
        "e",
        forward=forward,
    )
    assert to_multiset(joined) == to_multiset(expected)


def test_as_of_join_distributes_hot_key_with_identical_timestamps(hot_rows):
    df = hot_rows.withColumn("t", F.lit(5))
    events = hot_rows.select("key", F.lit(5).alias("e"))
    matched = ordered.as_of_join(df, events, "key", "t", "e").filter(F.col("e") == 5)
    assert matched.count() == 600_000
    assert max_partition_share(matched) < 1 / 6


def make_parent_graph():
    """Build a parent map with shuffled IDs: a long chain, a hub, cycles with tails, random edges."""
    rng = Random(4)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        **dict.fromkeys(range(70, 170), 3),
    }
    for length in (1, 2, 3, 8, 37):
        start = len(parents)
        parents |= {start + step: start + (step + 1) % length for step in range(length)}
        parents |= {
            node: node - 1 for node in range(start + length, start + length + 5)
        }
    parents |= {
        node: rng.choice([None, rng.randrange(450)])
        for node in range(len(parents), 400)
    }
    node_ids = rng.sample(range(450), 450)
    return {
        node_ids[node]: None if parent is None else node_ids[parent]
        for node, parent in parents.items()
    }


def walk_ancestors(parents, node):
    """Return ``node`` and its ancestors in order, stopping before any node repeats."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents.get(node)
    return path


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(table):
    parents, expected = make_parent_graph(), []
    for node, parent in parents.items():
        path = walk_ancestors(parents, node)
        has_root = parents.get(path[-1]) in (None, path[-1])
        expected.append(
            (node, parent, *((path[-1], len(path) - 1) if has_root else (None, None)))
        )
    assert to_multiset(
        graph.find_roots(table(list(parents.items()), "node long, parent long"))
    ) == to_multiset(expected)


def test_roll_up_counts_each_node_once_per_ancestor(table):
    parents = make_parent_graph()
    sums = defaultdict(int)
    for node in parents:
        for ancestor in walk_ancestors(parents, node):
            sums[ancestor] += node
    nodes = table(
        [(*edge, edge[0]) for edge in parents.items()],
        "node long, parent long, weight long",
    )
    assert to_multiset(graph.roll_up(nodes, ["weight"])) == to_multiset(
        (node, sums[node]) for node in parents
    )


def test_roll_up_handles_single_long_cycle(spark):
    cycle_df = spark.range(21).selectExpr(
        "id AS node", "(id + 1) % 21 AS parent", "1L AS weight"
    )
    assert to_multiset(graph.roll_up(cycle_df, ["weight"]), "weight") == to_multiset(
        [(21,)] * 21
    )


def test_connected_components_match_brute_force(table):
    edges = [
        edge for edge in make_parent_graph().items() if edge[1] not in (None, edge[0])
    ]
    expected = []
    for edge in edges:
        overlapping = [members for members in expected if members & set(edge)]
        expected = [members for members in expected if members not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    components = graph.connected_components(table(edges * 2, "node long, other long"))
    actual = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("members")
    )
    assert to_multiset(actual, "members") == to_multiset(
        [sorted(members)] for members in expected
    )
