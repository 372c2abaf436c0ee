"""Test the run-length index, window grouping and repeated-passage detection against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm.anchors import group_windows_by_anchor
from claimlake.llm.arrays import flatten_binary
from claimlake.llm.frames import read_table
from claimlake.llm.queries import repeated_document_passages
from claimlake.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from claimlake.llm.run_length_index import build_index, build_suffix_array
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
short_byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)


def sliding_windows(text, size):
    return [text[start : start + size] for start in range(len(text) - size + 1)]


def deduplicate_brute_force(texts, size):
    """Yield the repeated spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, size)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, size)):
            if window_counts[window] > 1:
                mask[start : start + size] = b"x" * size
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def assert_matches_brute_force(spark, texts, size, **options):
    result_df = find_repeated_passages(
        make_texts_df(spark, texts), min_bytes=size, **options
    )
    rows = to_sorted_tuples(result_df, "doc_id", "repeated_spans", "kept_bytes")
    assert [row[1:] for row in rows] == list(deduplicate_brute_force(texts, size))


@hypothesis_settings
@given(short_byte_strings)
def test_suffix_array_is_sorted(text):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(short_byte_strings, st.sampled_from([1, 1, 1, 3])),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_are_exact(weighted_texts):
    texts, copy_counts = zip(*weighted_texts)
    index = build_index(*flatten_binary(pa.array(texts)), np.array(copy_counts))
    match_lengths = index.matching_statistics()
    corpus = [text for text, count in weighted_texts for _ in range(count)]
    window_counts = Counter(
        w
        for text in corpus
        for size in range(1, 41)
        for w in sliding_windows(text, size)
    )
    for text, offset in zip(texts, index.offsets):
        for start in range(len(text)):
            stops = range(start + 1, len(text) + 1)
            assert match_lengths[offset + start] == sum(
                window_counts[text[start:stop]] > 1 for stop in stops
            )


def test_duplicate_texts_do_not_increase_run_count():
    data, offsets = flatten_binary(pa.array([prose(1), prose(2)]))
    unique_index, duplicated_index = (
        build_index(data, offsets, np.array([count, 1])) for count in (1, 10**12)
    )
    assert len(unique_index.heads) == len(duplicated_index.heads) < len(data)
    assert (
        duplicated_index.matching_statistics()[0]
        == offsets[1]
        > unique_index.matching_statistics()[0]
    )


@hypothesis_settings
@given(st.lists(short_byte_strings, max_size=6), st.integers(1, 12), st.integers(0, 11))
def test_duplicate_windows_share_anchor_and_are_all_counted(
    texts, anchor_width, extra_bytes
):
    size = anchor_width + extra_bytes
    segments = group_windows_by_anchor(
        *flatten_binary(pa.array(texts, pa.binary())), size, anchor_width
    )
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    covered_windows = []
    for row, start, stop, anchor, count in zip(*segments):
        anchor_counts[anchor] += count
        for offset in range(start, stop):
            covered_windows.append(texts[row][offset : offset + size])
            anchors_by_window[covered_windows[-1]].append(anchor)
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, size)
    ]
    for anchors in anchors_by_window.values():
        assert len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= len(anchors)


def test_finds_repeats_at_min_length_within_a_text_and_in_long_texts(spark):
    passage = prose(1, 60)
    other_passage = prose(2, 60)
    long_text = prose(3, 120_000, "de")
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{other_passage[:199]}{delimiter}" for delimiter in "34"),
        *("a" * 200, "b" * 201, "xy " * 9000, f"{prose(4)}<{prose(5)}>{prose(4)}"),
        *(prose(6)[:150], prose(6)[150:300], prose(6)[:300]),
        *(
            long_text,
            long_text[50_000:70_000] + "!" + long_text[70_001:90_000],
            *EDGE_CASE_TEXTS,
        ),
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(("size", "index_bytes"), [(200, 1500), (12, 40)])
def test_splitting_skewed_anchor_groups_preserves_result(many_tasks, size, index_bytes):
    rng = random.Random(size)
    boilerplate = prose(1, size // 3)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(size)))

    texts = [
        generate_noise() + boilerplate[rng.randrange(9) :] + generate_noise()
        for _ in range(60)
    ]
    texts += ["z" * rng.randrange(3 * size) for _ in range(20)] + [prose(2)] * 40
    assert_matches_brute_force(many_tasks, texts, size, index_bytes=index_bytes)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared, duplicate = prose(1, 60), prose(2, 60)
    rows = [
        (1, f"aé{shared}語z"),
        (None, f"bũ{shared}誠y"),
        (3, duplicate),
        (3, duplicate),
    ]
    rows += [(4, None), (5, ""), (6, prose(3)), (7, f" {shared}\n")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "spans", "parts", "rest"
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(None, "by"), (1, "az"), (4, None), (5, ""), (6, prose(3))]
    assert to_sorted_tuples(cleaned_df, "doc_id", "text", "source") == [
        (*row, "mine") for row in expected
    ]


def test_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(
        *to_sorted_tuples(
            read_table(spark, str(small_dir), "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, deduplicate_brute_force(texts, 200)
        )
        for size in [len(text.encode())]
    ]
    assert (
        to_sorted_tuples(repeated_document_passages(spark, str(small_dir))) == expected
    )
