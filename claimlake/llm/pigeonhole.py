"""Exact Hamming-distance self-join using the generalised pigeonhole principle.

Split 64 bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to distance - m + 1. Any two fingerprints within the distance are then within the threshold in
at least one partition (Qin et al., "GPH", 2018). Thresholds are chosen per fingerprint to minimise
the estimated candidate count: partitions where its value is frequent are skipped, in exchange for
a larger search radius in partitions where its value is rare.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
    rebatch_by_key,
)
from claimlake.llm.components import find_local_roots
from claimlake.llm.frames import stored, sum_counters, estimate_rows_per_task

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# Large buckets are split into a grid of cells. A cell's member and probe counts are each roughly
# the number of fingerprints per task, clamped to these bounds.
MIN_CELL_SIDE, MAX_CELL_SIDE = 128, 2048

_SEGMENT_BITS = 11
_PAIR_BATCH_SIZE = 2**20
_PROBE_BATCH_SIZE = 2**18


def _extract_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _split_into_segments(partition: Sequence[int]) -> list[np.ndarray]:
    """Split a partition's bits into segments short enough for a full histogram of their values."""
    return np.array_split(partition, -(-len(partition) // _SEGMENT_BITS))


def _segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _build_bitmask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniform bits. It decreases as the corpus grows."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radii = [
            (distance + 1 + index) // num_partitions - 1
            for index in range(num_partitions)
        ]
        num_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[list[int]]:
    """Group correlated bits, given their co-occurrence counts over ``total`` fingerprints.

    This concentrates skew in a few partitions that can be skipped, keeping the others balanced.
    """
    means = cooccurrence.diagonal() / total
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence / total - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for index in range(num_partitions):
        partition: list[int] = []
        while len(partition) < (BITS + index) // num_partitions:
            affinity = correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming over the partitions.

    ``costs[partition, threshold + 1, row]`` covers thresholds from -1 to the distance.
    The result is indexed by partition and row.
    """
    num_partitions, num_levels, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: allocated + 1] + min_costs[allocated::-1]
            for allocated in range(num_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    allocated = np.empty((num_partitions, num_rows), np.int64)
    allocated[0] = num_levels - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocated[partition] = backpointers[partition - 1][
            allocated[0], np.arange(num_rows)
        ]
        allocated[0] -= allocated[partition]
    return allocated - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and frequency statistics used to search a set of fingerprints.

    Attributes:
        partitions: Bit positions of each partition.
        nearby: For each segment of each partition, the fraction of all fingerprints at each
            Hamming distance (row) from each segment value (column).
    """

    distance: int
    total: int
    partitions: list[list[int]]
    nearby: list[list[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Allocate thresholds from estimated candidate counts, assuming independent segments."""
        bits = _unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, partition, tables in zip(costs, self.partitions, self.nearby):
            frequencies = [np.full(len(bits), float(radius == 0)) for radius in radii]
            for segment, table in zip(_split_into_segments(partition), tables):
                segment_frequencies = table[:, _segment_values(bits, segment)]
                frequencies = [
                    sum(
                        frequencies[r - d] * segment_frequencies[d]
                        for d in range(r + 1)
                    )
                    for r in radii
                ]
            probe_counts = np.array(
                [_hamming_ball_size(len(partition), radius) for radius in radii]
            )
            cost[1:] = (
                self.total * np.cumsum(frequencies, axis=0)
                + PROBE_COST * probe_counts[:, None]
            )
        return allocate_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's member entries (one per partition) and its probe entries."""

        def build_batch(
            buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            signed = [buckets.view(np.int64), fingerprints.view(np.int64)]
            probe_flags = np.full(len(buckets), is_probe)
            return pa.record_batch(
                [*signed, probe_flags], ["bucket", "fingerprint", "is_probe"]
            )

        for fingerprints in map(_extract_fingerprints, batches):
            for partition, thresholds in zip(
                self.partitions, self.thresholds(fingerprints)
            ):
                yield build_batch(
                    fingerprints & _build_bitmask(partition), fingerprints, False
                )
                for radius in range(thresholds.max() + 1):
                    flip_masks = np.fromiter(
                        map(_build_bitmask, combinations(partition, radius)), np.uint64
                    )
                    probes = fingerprints[thresholds >= radius]
                    for chunk in iter_batch_slices(
                        np.full(len(probes), len(flip_masks)), _PROBE_BATCH_SIZE
                    ):
                        buckets = (
                            probes[chunk, None] & _build_bitmask(partition)
                        ) ^ flip_masks
                        yield build_batch(
                            buckets.ravel(), probes[chunk].repeat(len(flip_masks)), True
                        )


def _frequencies_by_distance(frequencies: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(frequencies))
    masks_by_radius = [
        values[np.bitwise_count(values) == radius] for radius in range(distance + 1)
    ]
    return np.array(
        [frequencies[values[:, None] ^ masks].sum(axis=1) for masks in masks_by_radius]
    )


def plan_probes(
    fingerprints: DataFrame, distance: int, num_partitions: int | None = None
) -> ProbePlan:
    """Build a probe plan from bit statistics; only fixed-size counters leave the executors."""
    total = max(fingerprints.count(), 1)

    def count_bit_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _unpack_bits(_extract_fingerprints(batch)).astype(float)
        yield (bits.T @ bits).astype(np.int64).ravel()

    cooccurrence = sum_counters(fingerprints, count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    partitions = partition_bits_by_correlation(
        cooccurrence, total, num_partitions or choose_partition_count(total, distance)
    )
    segments = [
        segment
        for partition in partitions
        for segment in _split_into_segments(partition)
    ]
    num_bins = 2**_SEGMENT_BITS

    def count_segment_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _unpack_bits(_extract_fingerprints(batch))
        yield np.concatenate(
            [
                np.bincount(_segment_values(bits, s), minlength=num_bins)
                for s in segments
            ]
        )

    counts = sum_counters(fingerprints, count_segment_values, len(segments) * num_bins)
    frequencies = iter(counts.reshape(-1, num_bins) / total)
    frequency_tables = [
        [
            _frequencies_by_distance(next(frequencies), distance)
            for _ in _split_into_segments(partition)
        ]
        for partition in partitions
    ]
    return ProbePlan(distance, total, partitions, frequency_tables)


def _assign_cells(entries: DataFrame, cell_side: int) -> DataFrame:
    """Salt and replicate entries into bounded cells covering each bucket's probe-member pairs."""
    is_probe = F.col("is_probe")
    grids = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(~is_probe) / cell_side).alias("member_slices"),
        F.ceil(F.count_if(is_probe) / cell_side).alias("probe_slices"),
        (F.min("fingerprint") < F.max("fingerprint")).alias("shared"),
    )
    grids = stored(grids.filter("shared AND member_slices > 0 AND probe_slices > 0"))
    num_salts = F.when(is_probe, F.col("probe_slices")).otherwise(
        F.col("member_slices")
    )
    num_replicas = F.col("member_slices") + F.col("probe_slices") - num_salts
    salted = entries.join(grids, "bucket").withColumns(
        {
            "own": F.pmod(F.xxhash64("fingerprint"), num_salts),
            "others": F.sequence(F.lit(0), num_replicas - 1),
        }
    )
    salted = salted.withColumn("other", F.explode("others"))
    probe_cell, member_cell = (
        F.xxhash64("bucket", *coordinates)
        for coordinates in (("other", "own"), ("own", "other"))
    )
    cell = F.when(is_probe, probe_cell).otherwise(member_cell)
    return salted.select(cell.alias("cell"), "is_probe", "fingerprint")


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's probes with its members and yield a spanning forest of the matches."""
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = _extract_fingerprints(batch)
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        offsets = run_offsets(batch["cell"].to_numpy())
        cells = parent_indices(np.diff(offsets))[is_probe]
        member_counts = np.add.reduceat(~is_probe, offsets[:-1], dtype=np.int64)[cells]
        probes = fingerprints[is_probe]
        for chunk in iter_batch_slices(member_counts, _PAIR_BATCH_SIZE):
            left = probes[chunk].repeat(member_counts[chunk])
            right = fingerprints[
                concat_ranges(offsets[cells[chunk]], member_counts[chunk])
            ]
            is_match = (left < right) & (np.bitwise_count(left ^ right) <= distance)
            nodes, roots, _ = find_local_roots(
                left[is_match].view(np.int64), right[is_match].view(np.int64)
            )
            yield pa.record_batch({"left": nodes, "right": roots}).filter(
                nodes != roots
            )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    cell_side: int | None = None,
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same components as all pairs within ``distance``.

    ``fingerprints`` must be materialised, with distinct values in the ``fingerprint`` column. The
    number of bit partitions and the cell size affect only performance.
    """
    if not 0 <= distance < BITS // 4:
        raise ValueError(f"The distance must be from 0 to {BITS // 4 - 1} bits.")
    plan = plan_probes(fingerprints, distance, num_partitions)
    entries = fingerprints.mapInArrow(
        plan.entries, "bucket long, fingerprint long, is_probe boolean"
    )
    side_length = cell_side or estimate_rows_per_task(
        fingerprints, plan.total, MIN_CELL_SIDE, MAX_CELL_SIDE
    )
    cells = _assign_cells(entries, side_length).repartition("cell")
    sorted_cells = cells.sortWithinPartitions("cell", "is_probe")
    return sorted_cells.mapInArrow(
        partial(_verify_candidates, distance), "left long, right long"
    )
