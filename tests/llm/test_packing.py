"""Test tokenization against ``tokenizers``, and packing against its limits and a reference loop."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlake.llm.frames import read_table
from claimlake.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from claimlake.llm.queries import (
    WORD_TOKENIZER,
    packed_documents,
    resolve_tokenizer_path,
)
from claimlake.llm.tokens import tokenize_and_chunk
from tests.comparing import collect_rows, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    make_texts_df,
    with_conflicting_columns,
)


def compute_reference_pieces(tokenizer_name, documents, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_sequence_lengths(packed_df):
    """Return the piece lengths in each sequence, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length or 0)
    return list(sequences.values())


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(7)
    alphabet = [*"aJIsΣİßé1'.,!<|  \n\t\x1c\xa0̸̌̇語", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(1, 40_000, "de")]
    docs_df = with_conflicting_columns(make_texts_df(spark, texts), "piece", "length")
    pieces_df = tokenize_and_chunk(docs_df, resolve_tokenizer_path(name), 64, end_id=1)
    assert to_sorted_tuples(pieces_df) == list(
        compute_reference_pieces(name, enumerate(texts), 64)
    )


def test_best_fit_matches_reference_with_all_three_constraints_binding():
    capacity = SequenceCapacity(
        tokens=128, documents=4, attention=4096, weights=(1, 0.5, 2)
    )
    lengths = np.random.default_rng(8).integers(1, 64, 400)
    bins, expected = [], []

    def get_remaining_capacity(sizes):
        used = (sum(sizes), len(sizes), sum(size**2 for size in sizes))
        return [1 - amount / limit for amount, limit in zip(used, (128, 4, 4096))]

    for length in lengths:
        candidates = [
            (
                sum(
                    weight * fraction**2
                    for weight, fraction in zip(capacity.weights, remaining)
                ),
                bin_index,
            )
            for bin_index, sizes in enumerate(bins)
            if min(remaining := get_remaining_capacity([*sizes, length])) >= 0
        ]
        if not candidates:
            bins.append([])
        best_bin = min(candidates)[1] if candidates else len(bins) - 1
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert list(zip(*pack_best_fit(lengths, capacity))) == expected


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit(np.array([11]), SequenceCapacity(tokens=20, attention=100))


def test_grouped_packing_preserves_rows_with_low_overhead(many_tasks):
    rng = random.Random(9)
    rows = (
        [(n, rng.randint(1, 100)) for n in range(1000)]
        + [(None, 30)] * 500
        + [(1, None)]
    )
    pieces_df = with_conflicting_columns(
        make_df(many_tasks, rows, "id long, length long"), "offset", "rank"
    )
    packed_df = pack_pieces(
        pieces_df, SequenceCapacity(tokens=256), ["id"], group_size=400
    )
    sequences = get_sequence_lengths(packed_df)
    assert to_sorted_tuples(packed_df, "id", "length", "rank") == to_sorted_tuples(
        pieces_df, "id", "length", "rank"
    )
    assert max(map(sum, sequences)) <= 256
    assert len(sequences) < 1.03 * sum(map(sum, sequences)) / 256

    repacked_df = pack_pieces(
        pieces_df.repartition(3), SequenceCapacity(tokens=256), ["id"], group_size=400
    )
    assert to_sorted_tuples(repacked_df) == to_sorted_tuples(packed_df)


def test_sequences_are_assembled_in_order(spark):
    rows = [(1, b"aaaa"), (3, b"b" * 12), (2, b"c" * 8)]
    pieces_df = make_df(spark, rows, "length long, token_ids binary")
    packed_df = pack_pieces(pieces_df, SequenceCapacity(tokens=4), ["length"])
    assert collect_rows(assemble_sequences(packed_df).orderBy("sequence_id")) == [
        {"sequence_id": 0, "token_ids": b"b" * 12 + b"aaaa", "boundaries": [0, 3]},
        {"sequence_id": 1, "token_ids": b"c" * 8, "boundaries": [0]},
    ]


def test_query_packs_all_documents_with_low_overhead(spark, small_dir):
    documents = to_sorted_tuples(
        read_table(spark, str(small_dir), "documents"), "doc_id", "text"
    )
    packed_df = packed_documents(spark, str(small_dir)).cache()
    pieces = compute_reference_pieces(WORD_TOKENIZER, documents, 4096)
    expected = [(*piece, zlib.crc32(token_ids)) for *piece, token_ids in pieces]
    assert to_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected
    token_counts = list(map(sum, get_sequence_lengths(packed_df)))
    assert (
        max(token_counts) <= 4096 and len(token_counts) <= sum(token_counts) // 4096 + 2
    )
