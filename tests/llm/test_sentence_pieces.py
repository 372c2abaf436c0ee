"""Test SentencePiece trie matching, Viterbi encoding and round trips.

Results are compared with brute force and the reference library.
"""

import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm.double_array import build_trie
from claimlake.llm.queries import PIECE_MODEL, document_pieces, resolve_tokenizer_path
from claimlake.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
    build_piece_model,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


def encode_texts(model, texts):
    return model.encode(pa.array([f" {text}".encode() for text in texts])).to_pylist()


@hypothesis_settings
@given(
    st.sets(st.text("a\0é", min_size=1, max_size=4), min_size=1),
    st.text("a\0éz", max_size=30),
)
def test_trie_finds_all_key_occurrences(keys, text):
    ids_by_key = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    matches = build_trie(ids_by_key).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), key_id)
        for key, key_id in ids_by_key.items()
        for start in range(len(data))
        if data.startswith(key, start)
    )


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abé 語", max_size=14), min_size=1, max_size=4),
)
def test_viterbi_finds_optimal_segmentation(scores, texts):
    pieces = {piece: (256 + i, scores[piece]) for i, piece in enumerate(scores)}
    model = build_piece_model(pieces, range(256))

    @cache
    def compute_best_score(suffix):
        if not suffix:
            return 0
        candidates = {suffix[0]: model.fallback_score} | scores
        return max(
            candidates[piece] + compute_best_score(suffix[len(piece) :])
            for piece in candidates
            if suffix.startswith(piece)
        )

    for text, ids in zip(texts, encode_texts(model, texts)):
        num_fallback_chars = sum(
            piece_id < 256 and piece_id & 0xC0 != 0x80 for piece_id in ids
        )
        total_score = (
            model.scores[ids].sum() + num_fallback_chars * model.fallback_score
        )
        assert total_score == compute_best_score(f" {text}".replace(" ", "▁"))
        assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [text]


def write_unigram_model(model, path):
    """Save the vocabulary with the model's scores in the protobuf format of a unigram model."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id):
        type_checks = {
            2: processor.is_unknown,
            3: processor.is_control,
            6: processor.is_byte,
        }
        piece_type = next(
            (
                piece_type
                for piece_type, check in type_checks.items()
                if check(piece_id)
            ),
            1,
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, model.scores[piece_id], 0x18, piece_type
        )
        return encode_field(
            1,
            encode_field(1, processor.id_to_piece(piece_id).encode()) + score_and_type,
        )

    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    pieces = b"".join(map(serialize_piece, range(len(processor))))
    path.write_bytes(pieces + unigram_with_byte_fallback + preserve_whitespace)
    return str(path)


def test_ids_match_reference_unigram_encoder(model, tmp_path):
    path = write_unigram_model(model, tmp_path / "unigram.model")
    texts = [prose(seed, 25, lang) for lang in SYLLABLES for seed in range(20)]
    texts += [" two  spaces ", "tab\tand\nline", "𓀀 梦 ꙮ"]
    reference_encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    assert encode_texts(load_piece_model(path), texts) == reference_encoder.encode(
        texts
    )


def test_edge_case_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  ▁a▁ <s> <0x41> ",
        prose(1, 250_000),
        "the" * 20_000,
        "same",
        "same",
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_texts_df(spark, texts), "ids", "decoded"), model
    )
    assert to_sorted_tuples(
        decode_pieces(encoded_df, model), "doc_id", "decoded"
    ) == list(enumerate(texts))
    assert to_sorted_tuples(encoded_df.filter("doc_id < 2"), "doc_id", "ids") == [
        (0, None),
        (1, []),
    ]


def test_decodes_null_special_and_invalid_ids(spark, model):
    (word_ids,), lead_byte_id = encode_texts(model, ["word"]), int(model.byte_ids[0xC3])
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [0],
        [None, -5, 10**6],
        [lead_byte_id, *word_ids],
    ]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(id_lists), "n int, ids array<int>"), model
    )
    expected = [None, "", "word", "�", "���", "� word"]
    assert to_sorted_tuples(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_all_documents_round_trip(spark, small_dir):
    assert set(
        to_sorted_tuples(document_pieces(spark, str(small_dir)), "round_trip")
    ) == {(True,)}
