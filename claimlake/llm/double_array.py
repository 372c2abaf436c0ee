"""A double-array trie (Aoe, 1989) with vectorised matching at every position of a text."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT, _NONE = 0, -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where node ``n`` transitions on byte ``b`` to ``t = base[n] + b`` if ``check[t] == n``.

    ``value`` holds the value of the key ending at each node, or -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and value of every key match with ``stop <= limits[start]``."""
        results = [np.empty((3, 0), np.int32)]
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), _ROOT, np.int32)
        depth = 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            depth += 1
            has_transition = self.check[children] == nodes
            starts = starts[has_transition]
            nodes = children[has_transition]
            values = self.value[nodes]
            results.append(
                np.stack([starts, starts + depth, values])[:, values != _NONE]
            )
            in_bounds = starts + depth < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(np.concatenate(results, axis=1))


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from non-empty keys breadth-first, using first-fit allocation for children."""
    size = 257 + sum(map(len, values)) + 256 * len(values)
    occupied = bytearray(size)
    occupied[:256] = b"\x01" * 256
    entries = {"base": {}, "check": {}, "value": {}}
    queue = deque([(_ROOT, 0, sorted(values))])
    first_free = 0
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            entries["value"][node] = values[keys.pop(0)]
        branches = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not branches:
            continue
        min_byte = min(branches)
        slot = first_free = occupied.index(0, first_free)
        while any(occupied[slot - min_byte + byte] for byte in branches):
            slot = occupied.index(0, slot + 1)
        entries["base"][node] = slot - min_byte
        for byte, group in branches.items():
            child = slot - min_byte + byte
            occupied[child], entries["check"][child] = 1, node
            queue.append((child, depth + 1, group))

    def to_dense(name: str, fill_value: int) -> np.ndarray:
        array = np.full(occupied.rindex(1) + 257, fill_value, np.int32)
        array[list(entries[name])] = list(entries[name].values())
        return array

    return DoubleArrayTrie(
        to_dense("base", 0), to_dense("check", _NONE), to_dense("value", _NONE)
    )
