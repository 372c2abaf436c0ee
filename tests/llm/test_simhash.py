"""Test SimHash grouping, pigeonhole search and connected components against brute force."""

import random
import re
from itertools import combinations, pairwise, product

import numpy as np
import pytest
import xxhash

from claimlake.llm.components import connected_components
from claimlake.llm.pigeonhole import (
    allocate_thresholds,
    partition_bits_by_correlation,
    choose_partition_count,
    plan_probes,
    find_spanning_edges,
)
from claimlake.llm.queries import near_duplicate_documents
from claimlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    save,
    make_texts_df,
    with_conflicting_columns,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return set(map(frozenset, components.values()))


def make_skewed_fingerprints(seed):
    """Generate fingerprints from random walks that flip one to three bits per step.

    All walks start with the same low 24 bits.
    """
    rng, fingerprints = random.Random(seed), set()
    for _ in range(60):
        value = rng.getrandbits(40) << 24
        for _ in range(rng.choice([1, 5, 30])):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
    return np.array(sorted(fingerprints), np.uint64)


def make_fingerprints_df(spark, fingerprints):
    return make_df(
        spark, fingerprints.view(np.int64)[:, None].tolist(), "fingerprint long"
    )


@pytest.mark.parametrize(("distance", "parts"), [(2, None), (2, 2), (1, 1), (3, 5)])
def test_search_preserves_connectivity_across_bucket_splits(
    many_tasks, distance, parts
):
    fingerprints = make_skewed_fingerprints(distance)
    edges_df = find_spanning_edges(
        make_fingerprints_df(many_tasks, fingerprints), distance, parts, cell_side=16
    )
    pairs = combinations(fingerprints.view(np.int64).tolist(), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert similar_pairs and find_connected_components(
        to_sorted_tuples(edges_df)
    ) == find_connected_components(similar_pairs)


def test_skips_skewed_bit_partition_without_losing_edges(spark):
    base_values = np.random.default_rng(1).integers(
        0, 2**40, 5000, np.uint64
    ) << np.uint64(24)
    base_values[::2] |= np.uint64(2**24 - 1)
    flip_masks = np.array(
        [1 << a | 1 << b for a, b in combinations(range(0, 64, 3), 2)], np.uint64
    )
    fingerprints = np.concatenate(
        [base_values, base_values[: len(flip_masks)] ^ flip_masks]
    )
    df = make_fingerprints_df(spark, fingerprints)
    thresholds = plan_probes(df, 2).thresholds(fingerprints)
    assert (thresholds.sum(axis=0) == 0).all() and (
        thresholds.min(axis=0) == -1
    ).mean() > 0.9
    signed = fingerprints.view(np.int64).tolist()
    assert find_connected_components(
        to_sorted_tuples(find_spanning_edges(df, 2))
    ) == find_connected_components(zip(signed, signed[5000:]))


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(2).random((3, 5, 40))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        optimal = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(3).integers(0, 2, (4000, 64))
    bits[:, 5::6] = bits[:, [5]]
    partitions = partition_bits_by_correlation(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert set(range(5, 64, 6)) <= set(partitions[0])


def test_larger_corpora_use_fewer_bit_partitions():
    assert [choose_partition_count(10**power, 2) for power in (6, 10)] == [3, 2]


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(120)),
        *((-1, -n) for n in range(2, 80)),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        make_df(spark, edges, "left long, right long"), links_per_task=50
    )
    memberships = to_sorted_tuples(components_df)
    assert find_connected_components(memberships) == find_connected_components(edges)
    assert (
        len(memberships) == 201
        and len({component for _, component in memberships}) == 3
    )


def test_query_matches_brute_force(spark, tmp_path):
    words = prose(1, 900).split()
    variants = [
        " ".join(words[:i] + ["edit"] + words[i + 2 :]) for i in range(0, 900, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Ab c",
        "aB\tC",
        "Äb c",
        "äb c",
        "a b c d",
        *variants,
        prose(2, 70_000),
    ]
    fingerprints = list(map(fingerprint, texts))
    id_pairs = product(range(len(texts)), repeat=2)
    groups = find_connected_components(
        (a, b)
        for a, b in id_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", min(group)) for group in groups for n in group
    )
    assert any(len({fingerprints[n] for n in group}) > 2 for group in groups)
    data_dir = save(tmp_path, documents=make_texts_df(spark, texts))
    assert to_sorted_tuples(near_duplicate_documents(spark, data_dir)) == expected


def test_handles_null_keys_duplicate_rows_and_conflicting_columns(many_tasks):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        make_df(many_tasks, rows, "doc_id long, text string"), "fingerprint", "rank"
    )
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None)] * 2,
        (None, 4),
        *[(4, 4)] * 3,
        (5, 4),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        *sorted([(4, text_a), (4, text_b)]),
    ]
