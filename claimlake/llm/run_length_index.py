"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

The index stores one entry per BWT run and samples the suffix array only at run boundaries (Gagie,
Navarro and Prezza, 2020). Duplicate texts only lengthen runs, and copies beyond the second do not
affect the statistics, so the cost does not grow with the number of copies.
"""

from dataclasses import dataclass

import numpy as np

from claimlake.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    run_offsets,
    sliding_uint64,
)

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS - 1

_SEPARATOR = 0
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 4
_NEARLY_SORTED_DEPTH = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes in each pass."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols.")
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    depth = _INITIAL_DEPTH
    while len(rows):
        keys = keys << _POSITION_BITS | suffixes
        # Keys are nearly sorted in later passes, which favours a merge sort.
        keys.sort(kind="stable" if depth >= _NEARLY_SORTED_DEPTH else None)
        suffix_array[rows] = suffixes = keys & MAX_SYMBOLS
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            group_ranks[tied].astype(np.int64) << _POSITION_BITS
            | ranks[suffixes + depth]
        )
        depth *= 2
    return suffix_array


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index over a multiset of texts, with one row per suffix of each copy.

    Attributes:
        data, offsets: The concatenated, separator-terminated distinct texts and their offsets.
        heads, run_rows: The symbol and starting row of each run.
        first_samples, last_samples: The offsets in ``data`` of each run's first and last suffix.
        end_rows: The row of the empty suffix of each text's first copy.
    """

    data: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray
    run_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    end_rows: np.ndarray

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each ``data`` position.

        Traverse all texts backwards by LF mapping, tracking the longest common prefix (LCP) with
        the rows above and below. Within a run, the neighbouring row takes the same step, so the
        LCP increases by one. At a run boundary, the new neighbour comes from the nearest run of
        the same symbol, and the LCP is computed from the suffix array samples.
        """
        lf_table = self._steps()
        row_to_run = np.arange(len(lf_table), dtype=np.int32).repeat(
            np.diff(self.run_rows)
        )
        match_lengths = np.zeros(len(self.data), np.int32)
        rows = self.end_rows
        positions = self.offsets[1:] - 1
        starts = self.offsets[:-1]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        while (is_active := positions > starts).any():
            if not is_active.all():
                rows = rows[is_active]
                positions = positions[is_active]
                starts = starts[is_active]
                lcp_above = lcp_above[is_active]
                lcp_below = lcp_below[is_active]
            first_row, last_row, target_row, first_lcp, last_lcp = lf_table.take(
                row_to_run.take(rows), axis=0
            ).T
            lcp_above = np.where(rows > first_row, lcp_above + 1, first_lcp)
            lcp_below = np.where(rows < last_row, lcp_below + 1, last_lcp)
            rows = rows - first_row + target_row
            positions = positions - 1
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _steps(self) -> np.ndarray:
        """Build the LF-mapping lookup table, with one entry per run.

        Each entry holds the run's first and last row, the LF target of the first row, and the LCP
        lengths of the first and last row with their new neighbours above and below, respectively.
        """
        runs_by_symbol = np.argsort(self.heads, kind="stable")
        prev_runs = runs_by_symbol[:-1]
        next_runs = runs_by_symbol[1:]
        lf_table = np.zeros((len(runs_by_symbol), 5), np.int32)
        first_row, last_row, target_row, first_lcp, last_lcp = lf_table.T
        first_row[:], last_row[:] = self.run_rows[:-1], self.run_rows[1:] - 1
        target_row[runs_by_symbol] = counts_to_offsets(
            np.diff(self.run_rows)[runs_by_symbol]
        )[:-1]
        last_lcp[prev_runs] = first_lcp[next_runs] = self._common_lengths(
            self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1
        )
        return lf_table

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of positions, comparing eight bytes at a time."""
        remaining_bytes = np.repeat(
            self.offsets[1:] - 1, np.diff(self.offsets)
        ) - np.arange(len(self.data))
        max_lengths = np.minimum(remaining_bytes[left], remaining_bytes[right])
        words = sliding_uint64(self.data)
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.flatnonzero(max_lengths)
        offset = 0
        while len(active_pairs):
            diff_bits = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            lengths[active_pairs] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (max_lengths[active_pairs] > offset)
            ]
        return np.minimum(lengths, max_lengths)


def build_index(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray
) -> RunLengthIndex:
    """Index the texts in ``data``, delimited by ``offsets``, given each text's copy count."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(symbols)
    rows = counts_to_offsets(
        np.repeat(np.minimum(copy_counts, 2).astype(np.int8), np.diff(offsets))[
            suffix_array
        ]
    )
    bwt = symbols[suffix_array - 1]
    run_bounds = run_offsets(bwt)
    return RunLengthIndex(
        data=(symbols - 1).astype(np.uint8),
        offsets=offsets,
        heads=bwt[run_bounds[:-1]],
        run_rows=rows[run_bounds],
        first_samples=suffix_array[run_bounds[:-1]],
        last_samples=suffix_array[run_bounds[1:] - 1],
        end_rows=rows[np.argsort(suffix_array[: len(copy_counts)])].astype(np.int32),
    )
