"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns the nodes new random ranks, merges every node into the lowest-ranked node it
is known to reach, and continues with the contracted graph. Even a long chain shrinks by a constant
factor each time. Partitioning by edge rather than by node avoids skew from high-degree nodes, and
each task fully resolves its local components, which reduces the number of iterations.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    `edges` has two non-null columns of the same string or integer type. The first iteration uses
    all cores, and later ones size their partition count to the remaining edges.
    """
    join = partial(
        lookup_join, max_broadcast_rows=edges_per_task, rows_per_slice=edges_per_task
    )
    edges = materialize(edges.toDF("a", "b").distinct(), "edges")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(edges.count() / edges_per_task))
    merges: list[DataFrame] = []
    while num_partitions:
        partitioned_edges = partition_edges(edges, num_partitions, seed=len(merges))
        merges.append(materialize(_merge_nodes(partitioned_edges), "merges"))
        if num_partitions == 1:
            break
        edges = materialize(_contract_edges(edges, merges[-1], join), "edges")
        num_partitions = math.ceil(edges.count() / edges_per_task)

    labels = merges.pop()
    for previous_labels in reversed(merges):
        merged = join(
            previous_labels,
            labels.toDF("component", "merged_into"),
            ["component"],
            "left",
        )
        component = F.coalesce("merged_into", "component").alias("component")
        labels = materialize(merged.select("node", component), "components")
    return labels


def partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Add a seeded random rank for endpoints `a` and `b`, and partition the edges evenly."""
    rank_cols = {f"ticket_{side}": F.xxhash64(F.lit(seed), side) for side in ("a", "b")}
    ranked = edges.withColumns(rank_cols)
    # The final iteration is only complete if all remaining edges are in a single partition.
    return (
        ranked.coalesce(1)
        if num_partitions == 1
        else ranked.repartition(num_partitions, *rank_cols)
    )


def _merge_nodes(partitioned_edges: DataFrame) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any one partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (local_batches := list(batches)):
            return
        table = pa.Table.from_batches(local_batches)
        node_tables = (
            pa.table({"node": table[side], "ticket": table[f"ticket_{side}"]})
            for side in "ab"
        )
        nodes = pa.concat_tables(node_tables).group_by(["node", "ticket"]).aggregate([])
        nodes = nodes.sort_by([("ticket", "ascending"), ("node", "ascending")])
        endpoints = np.stack(
            [pc.index_in(table[side], nodes["node"]).to_numpy() for side in "ab"]
        )
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        roots = nodes.take(parent).rename_columns(["first", "ticket"])
        yield from roots.append_column("node", nodes["node"]).to_batches()

    node_type = partitioned_edges.schema["a"].dataType.simpleString()
    return (
        partitioned_edges.mapInArrow(
            find_local_components, f"first {node_type}, ticket long, node {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("ticket", "first"))["first"].alias("component"))
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    """Apply the merges to both endpoints, then drop self-loops and duplicate edges."""
    for side in ("a", "b"):
        edges = join(edges, merges.toDF(side, f"merged_{side}"), [side])
    endpoints = ("merged_a", "merged_b")
    return (
        edges.select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
