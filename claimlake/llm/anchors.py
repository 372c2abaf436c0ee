"""Partition keys for fixed-length text windows, such that identical windows get the same key.

A window's anchor is the minimum hash of its fixed-length substrings (Schleimer et al.,
"Winnowing", 2003). Adjacent windows usually share an anchor, so a run of them can be
shuffled as a single row.
"""

from typing import NamedTuple, Self

import numpy as np

from claimlake.llm.arrays import (
    run_start_mask,
    parent_indices,
    concat_ranges,
    mix64,
    sliding_uint64,
)

_WINDOW_BATCH_SIZE = 2**15


class WindowRuns(NamedTuple):
    """Ordered runs of consecutive windows that share a partition key.

    Attributes:
        row: Index of the text containing each run.
        start, stop: Range of byte offsets ``[start, stop)`` at which the run's windows begin.
        route: Partition key.
        hits: Upper bound on the number of anchor occurrences in the run.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    route: np.ndarray
    hits: np.ndarray

    def merged(self) -> Self:
        """Merge adjacent runs that have the same key."""
        is_start = run_start_mask(self.row, self.route) | (
            self.start != np.roll(self.stop, 1)
        )
        stops = self.stop[np.roll(is_start, -1)]
        hits = np.add.reduceat(self.hits, np.flatnonzero(is_start))
        return WindowRuns(
            self.row[is_start], self.start[is_start], stops, self.route[is_start], hits
        )

    def cut(self, max_windows: int) -> Self:
        """Split runs into chunks of at most ``max_windows`` windows."""
        counts = -(-(self.stop - self.start) // max_windows)
        chunks = WindowRuns(*(values[parent_indices(counts)] for values in self))
        starts = chunks.start + max_windows * concat_ranges(0, counts)
        return chunks._replace(
            start=starts, stop=np.minimum(starts + max_windows, chunks.stop)
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    covered = min(length, 8)
    words = sliding_uint64(data)[: len(data) - covered + 1]
    hashes = mix64(words & np.uint64(256**covered - 1))
    while step := min(covered, length - covered):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum (by high bits) in each window of ``width`` hashes."""
    index_mask = np.uint64(2**24 - 1)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & index_mask).view(np.int64)


def group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int, width: int
) -> WindowRuns:
    """Group windows into runs by anchor, chosen from ``width`` equal-length substrings per window.

    A run averages about ``width / 2`` windows. With a width of 1, the anchor is the whole window.
    """
    batch_runs = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch = data[base : base + _WINDOW_BATCH_SIZE + window_size - 1]
        hashes = _hash_substrings(batch, window_size - width + 1)
        positions = _sliding_argmin(hashes, width)
        starts = np.flatnonzero(run_start_mask(positions))
        selected = positions[starts]
        batch_runs.append(
            np.stack([base + starts, base + selected, hashes[selected].view(np.int64)])
        )
    run_starts, positions, anchors = np.concatenate(batch_runs, axis=1)

    # The texts were scanned as one buffer, so drop windows that cross a text boundary.
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, offsets, limits]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    hits = run_start_mask(positions[run_ids]).astype(np.int64)
    text_starts = offsets[rows]
    return WindowRuns(
        rows, starts - text_starts, stops - text_starts, anchors[run_ids], hits
    ).merged()
