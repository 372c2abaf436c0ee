"""Connected components by iterative contraction, for graphs with 64-bit node IDs."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import mix64
from claimlake.llm.frames import stored

EDGES_PER_TASK = 500_000


def find_local_roots(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run union-find on the edges and return each node, its root and the root's priority.

    Priorities are seeded hashes, so that no ordering of node IDs leads to long chains.
    """
    endpoints = np.concatenate([left, right])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    src, dst = ranks.reshape(2, -1)
    parent = np.arange(len(first_indices))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return (
        endpoints[first_indices],
        endpoints[first_indices][parent],
        priorities[parent],
    )


def _compute_contraction(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each node to its local root with the lowest priority value across all partitions."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            left, right = (
                col.to_numpy() for col in pa.concat_batches(edge_batches).columns
            )
            yield pa.record_batch(
                [*find_local_roots(left, right, seed)], ["node", "root", "priority"]
            )

    roots = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "node long, root long, priority long"
    )
    return stored(
        roots.groupBy("node").agg(F.min_by("root", "priority").alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, contraction: DataFrame) -> DataFrame:
    joined = df.join(contraction.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("root", node_col)).select(*df.columns)


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``left``, ``right``) with its ``component`` root node.

    Edges are partitioned evenly regardless of their endpoints, and each task merges the nodes
    connected within its partition. Each iteration merges every node with at least its
    first-ranked neighbour, so the number of iterations is logarithmic in component size.
    """
    edges = stored(edges.select("left", "right"))
    components = None
    for seed in count():
        num_partitions = max(-(-edges.count() // links_per_task), 1)
        mapping = _compute_contraction(edges, num_partitions, seed)
        components = (
            stored(_relabel_nodes(components, "component", mapping))
            if seed
            else mapping
        )
        if num_partitions == 1:
            return components
        remaining = _relabel_nodes(
            _relabel_nodes(edges, "left", mapping), "right", mapping
        ).filter("left != right")
        canonical_edges = remaining.select(
            F.least(*remaining.columns), F.greatest(*remaining.columns)
        )
        edges = stored(canonical_edges.toDF("left", "right").distinct())
