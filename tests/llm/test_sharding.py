"""Test weighted shard assignment, data movement during rebalancing and contiguous slots."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest

from claimlake.llm.queries import document_shards
from claimlake.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    compute_placement,
    build_uniform_topology,
)
from tests.comparing import get_query_plan, collect_rows, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, save, with_conflicting_columns

NUM_KEYS = 20_000


def get_shard_reassignments(spark, old_topology, new_topology):
    """Return the old and new placement of each key whose shard changes."""
    placements_df = spark.range(NUM_KEYS).select(
        compute_placement("id", old_topology), compute_placement("id", new_topology)
    )
    return [
        tuple(row.values())
        for row in collect_rows(placements_df.toDF("old", "new").filter("old != new"))
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        Shard(0, "north", "a", 1),
        Shard(1, "north", "a", 3),
        Shard(2, "north", "b", 2),
        Shard(3, "south", "a", 4),
        Shard(4, "south", "b", 0),
    ]
    sharded_df = assign_shards(spark.range(NUM_KEYS), "id", topology)
    counts = Counter(to_sorted_tuples(sharded_df, "shard", "region", "rack"))
    expected = {
        (s.shard, s.region, s.rack): s.weight * NUM_KEYS / 10
        for s in topology
        if s.weight
    }
    assert counts == pytest.approx(expected, rel=0.07)
    assert "Exchange" not in get_query_plan(
        sharded_df
    ) and "Python" not in get_query_plan(sharded_df)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    reassignments = get_shard_reassignments(
        spark, build_uniform_topology(8), build_uniform_topology(9)
    )
    assert {new["shard"] for _, new in reassignments} == {8}
    assert len(reassignments) == pytest.approx(NUM_KEYS / 9, rel=0.07)


def test_rows_move_only_to_subtree_with_increased_weight(spark):
    topology = build_uniform_topology(12)
    reweighted_shard = replace(topology[5], weight=3)
    reassignments = get_shard_reassignments(
        spark, topology, [*topology[:5], reweighted_shard, *topology[6:]][::-1]
    )
    assert reassignments
    for old, new in reassignments:
        level = next(
            level for level in ("region", "rack", "shard") if old[level] != new[level]
        )
        assert new[level] == getattr(reweighted_shard, level)


def test_rebalancing_within_rack_does_not_affect_other_racks(spark):
    old_topology = build_uniform_topology(8)
    new_topology = [
        replace(old_topology[0], weight=0.5),
        replace(old_topology[1], weight=1.5),
        *old_topology[2:],
    ]
    assert {
        (old["shard"], new["shard"])
        for old, new in get_shard_reassignments(spark, old_topology, new_topology)
    } == {(0, 1)}


@pytest.mark.parametrize(
    "topology", [[], [Shard(0, "r", "k", -1)], [Shard(0, "r", "k")] * 2]
)
def test_rejects_invalid_topologies(topology):
    with pytest.raises(ValueError):
        compute_placement("id", topology)


def test_slots_are_contiguous_with_hot_key_and_conflicting_columns(many_tasks):
    ids_df = make_df(
        many_tasks, [(n,) for n in [*range(400), *[7] * 300, None, None]], "id long"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(ids_df, "shard", "slot"),
        "id",
        build_uniform_topology(3),
    )
    actual = to_sorted_tuples(
        assign_slots(sharded_df, ["id"]), "shard", "id", "slot", "order"
    )
    for shard, size in Counter(row[0] for row in actual).items():
        assert [row[2] for row in actual if row[0] == shard] == list(range(size))
    assert len(actual) == 702 and {row[3] for row in actual} == {"mine"}


def test_query_computes_size_and_checksum_for_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "ü" * 2_000_000]
    docs_df = make_df(spark, enumerate(texts), "doc_id long, text string")
    result_df = document_shards(spark, save(tmp_path, documents=docs_df))
    assert to_sorted_tuples(result_df, "doc_id", "size", "text_crc32", "law") == [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in enumerate((text or "").encode() for text in texts)
    ]
