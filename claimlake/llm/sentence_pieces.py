"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

Text is prefixed with a whitespace marker and segmented into the pieces with the highest total log
score. Out-of-vocabulary characters use byte fallback. Text is not normalised, and literal marker
characters also use byte fallback, so the round trip is lossless. Neither encoding nor decoding
requires a shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import column
from claimlake.llm.arrays import (
    binary_array,
    concat_binary_groups,
    flatten_binary,
    list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
)
from claimlake.llm.double_array import DoubleArrayTrie, build_trie
from claimlake.llm.frames import map_text_batches

SPACE_MARKER = "▁"
# A byte-fallback character scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")
_BYTE_BATCH_SIZE = 2**20
_ID_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class PieceModel:
    """A compiled SentencePiece vocabulary. The whitespace marker is stored as a plain space.

    Attributes:
        trie: Maps the bytes of each normal piece to its id.
        scores: The log score of each id.
        fallback_score: The log score of a character encoded with byte fallback.
        byte_ids: The piece id for each of the 256 byte values.
        surfaces: The decoded bytes for each id, plus a final entry for invalid ids.
        splits_at_words: True if no piece extends from a word into the spaces that follow it.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    fallback_score: float
    byte_ids: np.ndarray
    surfaces: pa.Array
    splits_at_words: bool

    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        """Encode a batch of UTF-8 texts as piece ids, segmenting each distinct word only once."""
        data, text_offsets = flatten_binary(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        invalid_id = len(self.surfaces) - 1
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < invalid_id), ids, invalid_id)
        )
        joined = concat_binary_groups(
            pieces, counts_to_offsets(id_lists.value_lengths().fill_null(0))
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(words)
        starts, stops, ids, scores = self._lattice(data, offsets)
        path = _viterbi_path(starts, stops, scores, len(data))
        return list_array(ids[path], np.searchsorted(starts[path], offsets))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop, id and score of each candidate piece, including byte pieces."""
        starts, stops, ids = self.trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte)
        is_single_char = char_indices[starts] == char_indices[stops - 1]
        needs_fallback = np.ones(len(data), bool)
        needs_fallback[
            concat_ranges(starts[is_single_char], (stops - starts)[is_single_char])
        ] = False
        fallback_positions = np.flatnonzero(needs_fallback).astype(np.int32)
        piece_edges = (starts, stops, ids, self.scores[ids])
        fallback_edges = (
            fallback_positions,
            fallback_positions + 1,
            self.byte_ids[data[fallback_positions]],
            self.fallback_score * is_lead_byte[fallback_positions],
        )
        return [np.concatenate(pair) for pair in zip(piece_edges, fallback_edges)]


def _viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``size``.

    Every path visits the cut points (positions no edge crosses), so the segments between them are
    solved in parallel, one byte per step. Ties go to the path with the longer final edge.
    """
    max_stops = np.zeros(size + 1, np.int32)
    np.maximum.at(max_stops, starts + 1, stops)
    is_cut_point = np.maximum.accumulate(max_stops) == np.arange(size + 1)
    cut_points = np.flatnonzero(is_cut_point)
    depths = concat_ranges(0, np.diff(cut_points))
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
    edges_by_depth = np.argsort(depths, kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for low, high in pairwise(run_offsets(depths[edges_by_depth])):
        edges = edges_by_depth[low:high]
        path_scores = scores[edges] + (best_scores[starts[edges]] if low else 0)
        is_better = path_scores > best_scores[stops[edges]]
        edges = edges[is_better]
        best_scores[stops[edges]], backpointers[stops[edges]] = (
            path_scores[is_better],
            edges,
        )

    on_path = np.zeros(size + 1, bool)
    positions = cut_points[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_cut_point[positions]]
    return backpointers[on_path]


def build_piece_model(
    pieces: Mapping[str, tuple[int, float]],
    byte_ids: Sequence[int],
    unknown_id: int | None = None,
) -> PieceModel:
    """Build a model from each piece's id and log score, and the ids of the 256 byte pieces.

    Unassigned ids below the maximum are treated as control symbols and decode to an empty string.
    """
    ids = {
        piece.replace(SPACE_MARKER, " ").encode(): piece_id
        for piece, (piece_id, _) in pieces.items()
    }
    surfaces = {piece_id: text for text, piece_id in ids.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    if unknown_id is not None:
        surfaces[unknown_id] = "�".encode()
    surfaces[max(surfaces) + 1] = "�".encode()
    scores = np.zeros(max(surfaces))
    for piece_id, score in pieces.values():
        scores[piece_id] = score
    return PieceModel(
        trie=build_trie(ids),
        scores=scores,
        fallback_score=scores.min() - FALLBACK_PENALTY,
        byte_ids=np.array(byte_ids, np.int32),
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(max(surfaces) + 1)]
        ),
        splits_at_words=not any(b" " in text.lstrip(b" ") for text in ids),
    )


@cache
def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file, which must have byte fallback.

    Unigram models store log probabilities. BPE models store integer merge ranks, which are
    converted to log probabilities using Zipf's law. The ids still map to the same pieces, but the
    segmentation may differ from BPE's.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(processor.is_byte(byte_ids)):
        raise ValueError(f"{path} has no byte fallback.")
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = dict(zip(normal_ids, processor.get_score(normal_ids)))
    if all(score.is_integer() for score in scores.values()):
        ranked_ids = sorted(scores, key=scores.get, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        scores = {
            piece_id: -math.log(rank * harmonic_sum)
            for rank, piece_id in enumerate(ranked_ids, 1)
        }
    pieces = {
        processor.id_to_piece(piece_id): (piece_id, score)
        for piece_id, score in scores.items()
    }
    return build_piece_model(pieces, byte_ids, processor.unk_id())


def text_to_piece_ids(text: Column | str, model: PieceModel) -> Column:
    """Encode a text column as piece ids. Nulls are preserved and empty text yields no ids."""
    text = column(text)
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text))
    return F.when(
        text.isNotNull(),
        map_text_batches(model.encode, "array<int>", prefixed_text, _BYTE_BATCH_SIZE),
    )


def piece_ids_to_text(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text, converting markers to spaces and stripping the leading one.

    Null arrays stay null. The unknown piece, null or out-of-vocabulary ids, and invalid UTF-8
    byte sequences decode to U+FFFD. Control symbols are dropped.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in iter_batch_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield model.decode(id_lists[batch_slice])

    return F.arrow_udf(decode, "string")(ids)


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column, preserving duplicate rows. See ``text_to_piece_ids``."""
    return docs_df.withColumn("ids", text_to_piece_ids(text, model))


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column, preserving duplicate rows. See ``piece_ids_to_text``."""
    return encoded_df.withColumn("decoded", piece_ids_to_text(ids, model))
