"""Approximate nearest neighbours by cosine similarity, using a k-means tree with calibrated recall.

Each vector is assigned to a leaf of a tree whose depth scales with the corpus. A brute-force search
on a bounded sample of queries provides the ground truth, and the number of leaves probed per query
is increased until the target recall is met. For the search, adjacent leaves are grouped into cells
of bounded size, large leaves are split across cells, and each query is routed to the cells of its
probed leaves. To mitigate skew, hot cells are replicated and their queries spread across replicas.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    iter_batch_slices,
)
from claimlake.llm.frames import stored, stores_result, estimate_rows_per_task
from claimlake.llm.kmeans_tree import KMeansTree
from claimlake.llm.vector_index import (
    Block,
    TreeConfig,
    VectorIndex,
    to_vector_block,
    build_vector_index,
    sample_block,
)
from claimlake.operators.keyed import top_n_per_key

# Maximum number of queries collected to the driver for brute-force recall calibration.
CALIBRATION_QUERIES = 256
# Cell size defaults to roughly the number of vectors per task, clamped to these bounds.
MIN_CELL_ROWS, MAX_CELL_ROWS = 512, 8192
QUERIES_PER_CELL = 65_536

_QUERY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 2**14
_REPLICA_BITS = 24
_PROBE_GROWTH_FACTOR = 1.1
_MATCH_SCHEMA = "query_id long, id long, score double"
_CELL_SCHEMA = (
    "cell long, is_query boolean, id long, vector array<double>, leaves array<int>"
)

Batches = Iterator[pa.RecordBatch]


def _select_top_k(
    queries: Block, members: Block, approx_scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` members per query, given approximate cosines (-inf where not probed).

    Shortlisted pairs are rescored individually so that identical vectors tie exactly.
    """
    approx_scores[queries.ids[:, None] == members.ids] = -np.inf
    effective_k = min(k, len(members.ids))
    cutoffs = np.partition(approx_scores, -effective_k, axis=1)[:, [-effective_k]]
    query_idx, member_idx = np.nonzero(approx_scores > cutoffs - 1e-9)
    dot_products = (queries.vectors[query_idx] * members.vectors[member_idx]).sum(
        axis=1
    )
    scores = dot_products / (queries.norms[query_idx] * members.norms[member_idx])
    order = np.lexsort((members.ids[member_idx], -scores, query_idx))
    order = order[concat_ranges(0, np.bincount(query_idx)) < k]
    matches = [
        queries.ids[query_idx[order]],
        members.ids[member_idx[order]],
        scores[order],
    ]
    return pa.record_batch(matches, ["query_id", "id", "score"])


def _iter_probe_order(
    tree: KMeansTree, sizes: np.ndarray, query_vector: np.ndarray
) -> Iterator[int]:
    """Iterate over the non-empty leaves in the order a query probes them."""
    return (leaf for leaf in tree.best_bins(query_vector) if sizes[leaf])


def _select_probe_leaves(
    tree: KMeansTree, sizes: np.ndarray, queries: Block, num_probes: int
) -> list[np.ndarray]:
    """Return the first ``num_probes`` leaves that each query probes, sorted by leaf ID."""
    probe_orders = (
        islice(_iter_probe_order(tree, sizes, unit_vector), num_probes)
        for unit_vector in queries.units
    )
    return [np.sort(np.fromiter(probe_order, np.int32)) for probe_order in probe_orders]


@dataclass(frozen=True)
class _CellLayout:
    """Maps leaves to fixed-size cells by cumulative row count.

    Attributes:
        sizes: Row count of each leaf.
        load: Expected queries per leaf, as a multiple of the target queries per cell.
        visits: Number of leaves probed per query.
    """

    tree: KMeansTree
    sizes: np.ndarray
    load: np.ndarray
    visits: int
    cell_rows: int

    def place_members(self, batches: Batches) -> Batches:
        leaf_offsets = counts_to_offsets(self.sizes)
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            cells = (
                leaf_offsets[leaves] + _hash_row_ids(batch) % self.sizes[leaves]
            ) // self.cell_rows
            num_replicas = self._copies(cells)
            for chunk in iter_batch_slices(num_replicas, MAX_CELL_ROWS):
                rows = chunk.start + parent_indices(num_replicas[chunk])
                member_leaves = list_array(leaves[rows], np.arange(len(rows) + 1))
                yield _build_cell_batch(
                    cells[rows],
                    concat_ranges(0, num_replicas[chunk]),
                    False,
                    batch.take(rows),
                    member_leaves,
                )

    def place_queries(self, batches: Batches) -> Batches:
        leaf_offsets = counts_to_offsets(self.sizes)
        first_cell = leaf_offsets[:-1] // self.cell_rows
        last_cell = (leaf_offsets[1:] - 1) // self.cell_rows
        for batch in _split_batches(batches):
            probes = _select_probe_leaves(
                self.tree, self.sizes, to_vector_block(batch), self.visits
            )
            leaves = np.concatenate(probes)
            query_idx = parent_indices(list(map(len, probes)))
            cell_counts = last_cell[leaves] - first_cell[leaves] + 1
            for chunk in iter_batch_slices(cell_counts, _PROBE_BATCH_SIZE):
                rows = query_idx[chunk].repeat(cell_counts[chunk])
                cells = concat_ranges(first_cell[leaves[chunk]], cell_counts[chunk])
                offsets = run_offsets(rows, cells)
                probe_leaves = list_array(
                    leaves[chunk].repeat(cell_counts[chunk]), offsets
                )
                queries = batch.take(rows[offsets[:-1]])
                cells = cells[offsets[:-1]]
                yield _build_cell_batch(
                    cells,
                    _hash_row_ids(queries) % self._copies(cells),
                    True,
                    queries,
                    probe_leaves,
                )

    def _copies(self, cells: np.ndarray) -> np.ndarray:
        """Return the replica count of each cell, based on its most heavily loaded leaf."""
        leaf_offsets, (unique_cells, inverse) = counts_to_offsets(self.sizes)[
            :-1
        ], np.unique_inverse(cells)
        starts = (
            np.searchsorted(leaf_offsets, unique_cells * self.cell_rows, "right") - 1
        )
        stops = np.searchsorted(leaf_offsets, (unique_cells + 1) * self.cell_rows)
        return np.array(
            [int(self.load[start:stop].max()) + 1 for start, stop in zip(starts, stops)]
        )[inverse]


def _hash_row_ids(rows: pa.RecordBatch) -> np.ndarray:
    return mix64(rows["id"].to_numpy().view(np.uint64)).view(np.int64)


def _build_cell_batch(
    cells: np.ndarray,
    replica_ids: np.ndarray,
    is_query: bool,
    rows: pa.RecordBatch,
    leaves: pa.Array,
) -> pa.RecordBatch:
    key_columns = {
        "cell": cells << _REPLICA_BITS | replica_ids,
        "is_query": np.full(len(cells), is_query),
    }
    return pa.record_batch(
        key_columns | {"id": rows["id"], "vector": rows["vector"], "leaves": leaves}
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch[start : start + _QUERY_BATCH_SIZE]


def _search_cells(k: int, batches: Batches) -> Batches:
    """Buffer one cell's members at a time and stream its queries, searching their probed leaves."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(*map(np.asarray, batch.columns[:2])))
    )
    members = buffered_cell = None
    for (cell, is_query), chunks in groupby(
        runs, lambda run: (run[0][0], run[1][0].as_py())
    ):
        if not is_query:
            rows = pa.concat_batches(list(chunks))
            leaves = rows["leaves"].flatten().to_numpy()
            order = np.argsort(leaves)
            buffered_cell = cell
            members = to_vector_block(rows.take(order))
            leaves = leaves[order]
        elif cell == buffered_cell:
            for batch in _split_batches(chunks):
                queries = to_vector_block(batch)
                approx_scores = _compute_cosines_by_leaf(
                    queries.units, batch["leaves"], members.units, leaves
                )
                yield _select_top_k(queries, members, approx_scores, k)


def _compute_cosines_by_leaf(
    queries: np.ndarray,
    probe_leaves: pa.Array,
    members: np.ndarray,
    member_leaves: np.ndarray,
) -> np.ndarray:
    cosines = np.full((len(queries), len(members)), -np.inf)
    query_idx = parent_indices(probe_leaves.value_lengths().to_numpy())
    leaf_ids = probe_leaves.flatten().to_numpy()
    for start, stop in pairwise(run_offsets(member_leaves)):
        rows = query_idx[leaf_ids == member_leaves[start]]
        cosines[rows, start:stop] = queries[rows] @ members[start:stop].T
    return cosines


def _scan(queries: Block, k: int, batches: Batches) -> Batches:
    """Yield each batch's brute-force top ``k`` matches and their leaves for a small query set."""
    for batch in batches:
        members = to_vector_block(batch)
        matches = _select_top_k(queries, members, queries.units @ members.units.T, k)
        id_order = np.argsort(members.ids)
        rows = id_order[np.searchsorted(members.ids, matches["id"], sorter=id_order)]
        yield matches.append_column("leaf", batch["leaf"].take(rows))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(matches, ["query_id"], [F.desc("score"), "id"], k, rank="rank")


def _iter_probe_ranks(
    probe_order: Iterator[int], target_leaves: list[int]
) -> Iterator[int]:
    """Yield the 1-based rank of each target leaf in the probe order, stopping once all are found."""
    remaining = Counter(target_leaves)
    for rank, leaf in enumerate(probe_order, 1):
        yield from [rank] * remaining.pop(leaf, 0)
        if not remaining:
            return


def _calibrate_probe_count(
    index: VectorIndex, queries: Block, k: int, recall: float
) -> int:
    """Increase the probe count until the sampled queries reach the target recall."""
    exact_matches = index.rows.mapInArrow(
        partial(_scan, queries, k), f"{_MATCH_SCHEMA}, leaf int"
    )
    ground_truth = (
        _rank_matches(exact_matches, k).groupBy("query_id").agg(F.collect_list("leaf"))
    )
    true_leaves = dict(ground_truth.collect())
    probe_ranks = []
    for query_id, unit_vector in zip(queries.ids.tolist(), queries.units):
        probe_ranks += _iter_probe_ranks(
            _iter_probe_order(index.tree, index.sizes, unit_vector),
            true_leaves.get(query_id, []),
        )
    # Probing k + 1 non-empty leaves yields at least k rows, even after excluding the query itself.
    num_probes = k + 1
    while probe_ranks and np.mean(np.array(probe_ranks) <= num_probes) < recall:
        num_probes = int(num_probes * _PROBE_GROWTH_FACTOR) + 1
    return num_probes


def _estimate_node_load(
    index: VectorIndex, queries: Block, num_probes: int
) -> np.ndarray:
    """Return the fraction of sampled queries that probe each node."""
    probe_leaves = _select_probe_leaves(index.tree, index.sizes, queries, num_probes)
    return np.bincount(np.concatenate(probe_leaves), minlength=len(index.sizes)) / len(
        probe_leaves
    )


def _select_valid_vectors(
    rows: DataFrame, key: str, vector: str, is_query: Column
) -> DataFrame:
    """Deduplicate finite, non-zero vectors by key and keep those of the most common dimension."""
    values = F.col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.filter(
        F.col(key).isNotNull() & is_finite & F.exists(values, lambda x: x != 0)
    )
    projected = valid_rows.select(F.col(key).cast("long"), values, is_query).toDF(
        "id", "vector", "is_query"
    )
    aggregations = [
        F.min("vector").alias("vector"),
        F.bool_or("is_query").alias("is_query"),
    ]
    vectors = stored(projected.groupBy("id").agg(*aggregations))
    dimension = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return vectors.filter(F.size("vector") == F.lit(dimension))


@stores_result
def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.96,
    shape: TreeConfig = TreeConfig(),
    calibration_queries: int = CALIBRATION_QUERIES,
    cell_rows: int | None = None,
    cell_queries: int = QUERIES_PER_CELL,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours of each ``is_query`` row, excluding itself.

    The output has ``query_id``, ``rank`` (1-based), the neighbour's key and ``score``, the exact
    cosine similarity in double precision. Ties go to the smaller key. A row is excluded if its key
    is null, or if its vector is null, zero, not of the most common dimension, or has a null or
    non-finite component. Rows are deduplicated by key, keeping the lexicographically smallest
    vector. Other columns are ignored, and the result is empty if there are no queries.
    ``cell_rows`` and ``cell_queries`` affect only performance.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    vectors = _select_valid_vectors(rows, key, vector, is_query)
    queries = vectors.filter("is_query").select("id", "vector")
    if (query_sample := sample_block(queries, calibration_queries)) is None:
        schema = f"query_id long, rank int, `{key}` long, score double"
        return rows.sparkSession.createDataFrame([], schema)

    # Ties go to the smaller key, so only the k + 1 smallest keys per distinct vector need indexing.
    candidates = stored(
        top_n_per_key(vectors, ["vector"], ["id"], k + 1, "n").select("id", "vector")
    )
    index = build_vector_index(candidates, shape)
    num_probes = _calibrate_probe_count(index, query_sample, k, recall)

    load = (
        _estimate_node_load(index, query_sample, num_probes)
        * queries.count()
        / cell_queries
    )
    cell_rows = cell_rows or estimate_rows_per_task(
        rows, int(index.sizes.sum()), MIN_CELL_ROWS, MAX_CELL_ROWS
    )
    layout = _CellLayout(index.tree, index.sizes, load, num_probes, cell_rows)
    members = index.rows.mapInArrow(layout.place_members, _CELL_SCHEMA)
    routed_queries = queries.mapInArrow(layout.place_queries, _CELL_SCHEMA)
    cells = (
        members.union(routed_queries)
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query")
    )
    matches = _rank_matches(
        cells.mapInArrow(partial(_search_cells, k), _MATCH_SCHEMA), k
    )
    return matches.select("query_id", "rank", F.col("id").alias(key), "score")
