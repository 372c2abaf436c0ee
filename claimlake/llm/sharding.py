"""Assign rows to shards by weighted hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored by a hash of the key and its own name, scaled by its weight,
and the highest score is selected (Weil et al., "CRUSH", 2006). Selection probability is
proportional to weight, and a child's score is independent of its siblings. When weights change, a
row therefore moves only into or out of a subtree whose weight changed. Only built-in Spark
expressions are used.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, let, build_struct
from claimlake.llm.frames import (
    with_row_number,
    unnest_row,
    with_struct_fields,
    nest_row,
)

_LEVELS = ("region", "rack", "shard")
_TOPOLOGY_SCHEMA = """
    array<struct<name string, weight double, children
        array<struct<name string, weight double, children
            array<struct<name string, weight double>>>>>>
"""


@dataclass(frozen=True)
class Shard:
    """A shard with its location and relative weight. A weight of 0 drains the shard."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    raises the region's weight, so rows from other regions also move to its other shards.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str]
) -> list[dict[str, Any]]:
    level_key, nodes = attrgetter(levels[0]), []
    for name, group in groupby(sorted(shards, key=level_key), level_key):
        members = list(group)
        child_fields = (
            {"children": _build_subtrees(members, levels[1:])} if levels[1:] else {}
        )
        nodes.append(
            {
                "name": str(name),
                "weight": sum(shard.weight for shard in members),
                **child_fields,
            }
        )
    return nodes


def _select_weighted_node(key: Column, level: str, nodes: Column) -> Column:
    def score_node(node: Column, index: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key, F.lit(level), node["name"]), 11
        )
        return build_struct(
            length=F.log((hash_bits + 1) / 2**53) / node["weight"], index=index
        )

    return F.get(nodes, F.array_max(F.transform(nodes, score_node))["index"])


def compute_placement(key: Column | str, topology: Sequence[Shard]) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` for a key, hashed as a string."""
    if len({node.shard for node in topology}) < len(topology):
        raise ValueError("Shard numbers must be unique.")
    active_shards = [node for node in topology if node.weight != 0]
    if not active_shards or not all(node.weight > 0 for node in active_shards):
        raise ValueError("No weight may be negative, and one must be positive.")
    regions = F.from_json(
        F.lit(json.dumps(_build_subtrees(active_shards, _LEVELS))), _TOPOLOGY_SCHEMA
    )
    key = column(key).cast("string")

    def place_in_region(region: Column) -> Column:
        def place_in_rack(rack: Column) -> Column:
            shard = _select_weighted_node(key, "shard", rack["children"])["name"].cast(
                "int"
            )
            return build_struct(region=region["name"], rack=rack["name"], shard=shard)

        return let(
            _select_weighted_node(key, "rack", region["children"]), place_in_rack
        )

    return let(_select_weighted_node(key, "region", regions), place_in_region)


def assign_shards(df: DataFrame, key_col: str, topology: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns without a shuffle.

    Placement depends only on the key and the topology. Rows with equal keys share a shard, as do
    all rows with a null key.
    """
    return with_struct_fields(
        df, compute_placement(key_col, topology), **{level: level for level in _LEVELS}
    )


def assign_slots(sharded_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slot``, a gapless zero-based row number within each ``shard``, sorted by ``order_by``.

    Nulls sort first, and ties get consecutive slots. No shard is sorted in a single task.
    Empty input produces empty output.
    """
    nested_df = nest_row(sharded_df, shard="shard", order=F.struct(*order_by))
    return unnest_row(
        with_row_number(nested_df, ["shard"], ["order"], "slot"), slot="slot"
    )
