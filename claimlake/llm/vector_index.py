"""Index vectors in the leaves of a k-means tree that scales with the dataset.

The top levels are trained on a single bounded sample. Executors then split each oversized leaf
using a bounded sample of its rows, adding one level per pass, so scanning a leaf costs about the
same at any corpus size. Every vector is indexed, even if its leaf could not be split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import hash_sample, stored
from claimlake.llm.kmeans_tree import KMeansTree, build_kmeans_tree, k_means
from claimlake.operators.keyed import top_n_per_key

_NODE_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class TreeConfig:
    """Parameters for building the k-means tree.

    Attributes:
        branching: Maximum number of children per node.
        sample: Maximum number of vectors collected to the driver to train the top levels.
        sample_per_leaf: Number of sampled vectors used to train each new leaf.
        leaf_rows: Row count above which a leaf is split.
        passes: Maximum number of levels added below the top levels.
        tree_bytes: Tree size at which splitting stops, since the tree is sent to every task.
    """

    branching: int = 32
    sample: int = 20_000
    sample_per_leaf: int = 24
    leaf_rows: int = 2048
    passes: int = 3
    tree_bytes: int = 64 * 2**20


class VectorIndex(NamedTuple):
    """A tree, its materialized rows (``id``, ``vector``, ``leaf``) and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


class Block(NamedTuple):
    """A batch of vectors, each scaled by a power of two so squaring cannot overflow or underflow."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @property
    def units(self) -> np.ndarray:
        return self.vectors / self.norms[:, None]


def to_vector_block(batch: pa.RecordBatch) -> Block:
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return Block(
        batch["id"].to_numpy(), vectors, np.sqrt((vectors * vectors).sum(axis=1))
    )


def sample_block(vectors_df: DataFrame, max_samples: int) -> Block | None:
    """Sample up to ``max_samples`` vectors by id hash, or return ``None`` if there are none."""
    sample = hash_sample(vectors_df.select("id", "vector"), "id", max_samples).toArrow()
    return (
        to_vector_block(pa.concat_batches(sample.to_batches())) if len(sample) else None
    )


def _assign_to_leaves(tree: KMeansTree, vectors_df: DataFrame) -> VectorIndex:
    def add_leaf_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(to_vector_block(batch).units))
            )

    assigned_df = stored(
        vectors_df.mapInArrow(
            add_leaf_column, "id long, vector array<double>, leaf int"
        )
    )
    leaf_counts = assigned_df.groupBy("leaf").count().toArrow()
    sizes = np.bincount(leaf_counts["leaf"], leaf_counts["count"], len(tree.centres))
    return VectorIndex(tree, assigned_df, sizes.astype(np.int64))


def _find_oversized_leaves(index: VectorIndex, config: TreeConfig) -> np.ndarray:
    """Return oversized leaves, largest first, limited to the splits the tree size budget allows."""
    max_nodes = config.tree_bytes // (
        index.tree.centres[0].nbytes + _NODE_OVERHEAD_BYTES
    )
    max_splits = max(max_nodes - len(index.sizes), 0) // config.branching
    largest_leaves = np.argsort(-index.sizes, kind="stable")[:max_splits]
    return largest_leaves[index.sizes[largest_leaves] > config.leaf_rows]


def _compute_split_centroids(
    index: VectorIndex, config: TreeConfig
) -> dict[int, np.ndarray]:
    """Compute child centroids for each oversized leaf that yields more than one cluster."""
    if not len(leaves := _find_oversized_leaves(index, config)):
        return {}
    max_samples = config.branching * config.sample_per_leaf

    def cluster_leaf(sample: pa.Table) -> pa.Table:
        leaf = sample["leaf"][0].as_py()
        leaf_size = sample["size"][0].as_py()
        unit_vectors = to_vector_block(pa.concat_batches(sample.to_batches())).units
        points = np.unique(unit_vectors.round(9), axis=0)
        num_clusters = min(
            config.branching, 2 * leaf_size // config.leaf_rows, len(points)
        )
        centroids = k_means(points, num_clusters, np.random.default_rng(leaf))
        return pa.table({"leaf": [leaf], "centres": [centroids.tobytes()]})

    oversized_leaves = pa.table({"leaf": leaves, "size": index.sizes[leaves]})
    members_df = index.rows.join(
        F.broadcast(index.rows.sparkSession.createDataFrame(oversized_leaves)), "leaf"
    )
    bucket = F.pmod(F.xxhash64("id", "leaf"), F.col("size"))
    samples_df = top_n_per_key(
        members_df.filter(bucket < 2 * max_samples),
        ["leaf"],
        [bucket, "id"],
        max_samples,
        "drawn",
    )
    centroid_rows = (
        samples_df.groupBy("leaf")
        .applyInArrow(cluster_leaf, "leaf long, centres binary")
        .collect()
    )
    dim = index.tree.centres.shape[1]
    splits = {
        leaf: np.frombuffer(centroids).reshape(-1, dim)
        for leaf, centroids in sorted(centroid_rows)
    }
    return {leaf: centroids for leaf, centroids in splits.items() if len(centroids) > 1}


def build_vector_index(vectors_df: DataFrame, config: TreeConfig) -> VectorIndex:
    """Index a non-empty DataFrame. Each row needs a unique ``id`` and a finite, non-zero ``vector``."""
    initial_tree = build_kmeans_tree(
        sample_block(vectors_df, config.sample).units,
        config.branching,
        config.sample_per_leaf,
    )
    index = _assign_to_leaves(initial_tree, vectors_df)
    for _ in range(config.passes):
        if not (splits := _compute_split_centroids(index, config)):
            break
        index = _assign_to_leaves(index.tree.deepened(splits), vectors_df)
    return index
