"""Hierarchy traversal and connected components for graphs of any depth.

Each algorithm takes a number of iterations logarithmic in the longest path, keeps a fixed number
of rows per node or edge, and handles cycles. Every iteration is checkpointed to shared storage, so
losing an executor only reruns that executor's tasks for the current iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import lookup, alias_columns, union_by_name
from stewardry.functions.logic import holds
from stewardry.storage import materialize


def _checkpoint_and_count(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``rows`` and count the rows matching each condition."""
    checkpointed = materialize(rows)
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return checkpointed, checkpointed.agg(*alias_columns(**counts)).first().asDict()


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by traversing ``(node, parent)`` edges, given one per node.

    A root is a node whose parent is null or itself, or a parent that has no row of its own. Both
    added columns are null for nodes whose path leads into a cycle.
    """
    is_root = ~holds(F.col("parent") != F.col("node"))
    is_resolved = F.col("done")
    current, counts = _checkpoint_and_count(
        edges.select(
            "node",
            "parent",
            F.coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("long").alias("steps"),
            is_root.alias("done"),
        ),
        open=~is_resolved,
    )
    resolved_dfs = []
    while counts["open"]:
        # Pointer jumping: unresolved nodes skip to their ancestor's ancestor, doubling the distance.
        jumps = union_by_name(*resolved_dfs, current).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "steps", "done").alias("leap"),
        )
        resolved_dfs.append(current.filter(is_resolved))
        updated = lookup(current.filter(~is_resolved), jumps, "ancestor").select(
            "node",
            "parent",
            F.coalesce("leap.ancestor", "ancestor").alias("ancestor"),
            (F.col("steps") + F.coalesce("leap.steps", F.lit(0))).alias("steps"),
            F.coalesce("leap.done", F.lit(True)).alias("done"),
        )
        current, counts = _checkpoint_and_count(
            updated, open=~is_resolved, arrived=is_resolved
        )
        # Depths are contiguous, so if an iteration resolves no nodes, the rest lead into cycles.
        if not counts["arrived"]:
            break
    return union_by_name(*resolved_dfs, current).select(
        "node",
        "parent",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("steps")).alias("depth"),
    )


def roll_up(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` over each node and all of its descendants.

    ``nodes`` must have one row per ``node``, with its ``parent`` and non-null ``sum_cols``. A null
    or unknown parent ends a path. Each node is counted once per sum, even in a cycle.
    """
    state = materialize(
        nodes.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.col("node").alias("least_passed"),
            F.struct(*sum_cols).alias("own"),
            *sum_cols,
        )
    )
    is_active = F.col("ancestor").isNotNull()
    is_reached = F.col("reached")
    prev_reached_count = None
    while True:
        state, counts = _checkpoint_and_count(
            _pointer_jump(state, sum_cols),
            moving=is_active,
            reached=is_reached,
            relabelled=is_reached & F.col("relabelled"),
        )
        # If longer jumps reach as many nodes as shorter ones did, those are the cycle nodes.
        converged = counts["reached"] == prev_reached_count and not counts["relabelled"]
        if converged or not counts["moving"]:
            break
        prev_reached_count = counts["reached"]

    # Sums on a cycle are overcounted. Replace them with the total of all nodes that reach it.
    cycle_totals = (
        state.filter(is_active)
        .groupBy("loop")
        .agg(
            F.struct(*[F.sum(f"own.{name}").alias(name) for name in sum_cols]).alias(
                "whole"
            )
        )
    )
    labelled = state.withColumn("loop", F.when(is_active & is_reached, F.col("loop")))
    return lookup(labelled, cycle_totals, "loop").select(
        "node", *[F.coalesce(f"whole.{name}", name).alias(name) for name in sum_cols]
    )


def _pointer_jump(state: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Propagate each node's sums to its ancestor, then double the node's jump distance.

    ``least_passed`` is the minimum node id on the path to the ancestor. On a cycle it converges to
    the cycle's minimum node id, which is used as the cycle id.
    """
    descendant_sums = (
        state.filter(F.col("ancestor").isNotNull())
        .groupBy(F.col("ancestor").alias("node"))
        .agg(F.struct(*[F.sum(name).alias(name) for name in sum_cols]).alias("below"))
    )
    jumps = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "least_passed").alias("leap"),
    )
    return lookup(
        state.join(descendant_sums, "node", "left"), jumps, "ancestor"
    ).select(
        "node",
        "own",
        F.col("leap.ancestor").alias("ancestor"),
        F.least("least_passed", "leap.least_passed").alias("least_passed"),
        F.col("leap.least_passed").alias("loop"),
        (F.col("leap.least_passed") < F.col("least_passed")).alias("relabelled"),
        F.col("below").isNotNull().alias("reached"),
        *[
            (F.col(name) + F.coalesce(f"below.{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in undirected ``(node, other)`` edges with its connected ``component``.

    The component id is an arbitrary member's id. Each iteration merges every node into its
    minimum-hash neighbour, which contracts any graph by a constant factor on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Nodes whose
    only edge is a self-loop are excluded.
    """
    merges = []
    for seed in count():
        edges = materialize(_normalize_edges(edges))
        if merges and edges.isEmpty():
            break
        merges.append(materialize(_find_merge_targets(edges, seed)))
        for endpoint in ("node", "other"):
            targets = merges[-1].toDF(endpoint, "component")
            edges = (
                lookup(edges, targets, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    # Work backwards from the last (smallest) iteration to process each iteration's nodes once.
    components = merges.pop()
    for merge in reversed(merges):
        components = lookup(
            merge, components.toDF("component", "final"), "component"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours."""

    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )

    candidates = edges.select(
        F.least(build_sort_key("node"), build_sort_key("other")).alias("offer"),
        F.explode(F.array("node", "other")).alias("end"),
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min("offer")["id"].alias("component")
    )
