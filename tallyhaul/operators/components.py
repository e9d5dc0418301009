"""Connected components by iterative graph contraction.

Each task computes the local components of its own edges. Every node is then assigned a leader: the
node with the lowest hash across all of its local components. The leaders form a smaller graph for
the next iteration. Because the hash is reseeded each time, even a path scattered across all tasks
converges in a logarithmic number of iterations (Lacki, Mirrokni and Wlodarczyk, "Connected
Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyhaul.operators.skew import salted_join
from tallyhaul.storage.scratch import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Spark's default Arrow batch size, a task holds a million edges in memory at a time.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its component.

    Self-loops are ignored. Each iteration is written to the checkpoint directory, so losing an
    executor recomputes at most one iteration.
    """
    graph = materialize(_normalize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while not graph.isEmpty():
        members = materialize(_assign_leaders(graph, seed=len(leader_mappings)))
        leader_mappings.append(members.filter("is_first").select("node", "leader"))
        component_window = Window.partitionBy("task", "root")
        leader_edges = members.select(
            "leader", F.min("leader").over(component_window)
        ).toDF("a", "b")
        graph = materialize(_normalize_edges(leader_edges))
    labels = leader_mappings.pop() if leader_mappings else graph
    while leader_mappings:
        leader_labels = labels.toDF("leader", "moved")
        joined = salted_join(leader_mappings.pop(), leader_labels, ["leader"], "left")
        labels = materialize(
            joined.select("node", coalesce("moved", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Find each node's local ``root`` per task and pick the lowest-ranked one as its ``leader``.

    Tasks emit a node once per million edges, which limits skew even if it has a third of all edges.
    """
    node_type = graph.schema["a"].dataType.simpleString()
    ranked = graph.select(
        "a", "b", *(xxhash64(endpoint, lit(seed)) for endpoint in "ab")
    )
    local_roots = ranked.mapInArrow(
        _find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
    )
    window = Window.partitionBy("node").orderBy("rank", "root", "task")
    return local_roots.withColumn("task", spark_partition_id()).withColumns(
        {
            "leader": first("root").over(window),
            "is_first": row_number().over(window) == 1,
        }
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of ranked edges, yield every node with its lowest-ranked reachable node."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        a, b, a_rank, b_rank = pa.Table.from_batches(chunk).columns
        endpoints = [
            pa.table({"rank": a_rank, "node": a}),
            pa.table({"rank": b_rank, "node": b}),
        ]
        distinct_nodes = (
            pa.concat_tables(endpoints).group_by(["rank", "node"]).aggregate([])
        )
        nodes = distinct_nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
        endpoint_indices = (
            pc.index_in(endpoint, nodes["node"]).to_numpy() for endpoint in (a, b)
        )
        roots = nodes.take(find_component_roots(*endpoint_indices, len(nodes)))
        result = pa.table(
            {"node": nodes["node"], "root": roots["node"], "rank": roots["rank"]}
        )
        yield from result.to_batches()


def find_component_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node reachable from each zero-indexed node, given one task's edges."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
