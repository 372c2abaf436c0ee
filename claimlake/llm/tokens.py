"""Tokenize documents and split them into chunks that fit in a training sequence.

Token ids are packed into binary values as little-endian uint32, the format that data loaders
memory-map.
"""

import re
import string
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.arrays import (
    binary_array,
    concat_binary_groups,
    flatten_binary,
    byte_lengths,
    parent_indices,
    concat_ranges,
    iter_batch_slices,
)
from claimlake.llm.frames import BLOCK_BYTES

ID_BYTES = 4

# About 150 MB per Python worker.
_WORD_CACHE_SIZE = 1_200_000
_LOWER_CASE_BIT = np.uint8(0x20)
# Latin, Greek and Cyrillic letters, none of which combines with the preceding letter.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x0500))))
_PROBE_TEXT = f"  It's  a Probe,\tof CASE;\r\nnaïve 3.14 x{string.punctuation} 語 {_PLAIN_LETTERS}. "


def _pack_ids(token_ids: Iterable[int]) -> bytes:
    return array("I", token_ids).tobytes()


class _TextEncoder:
    """Encoder that runs the full tokenizer on each text, treating special tokens as plain text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def model_input(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.ids, texts.to_pylist()), pa.binary())


class _CachedWordEncoder(dict):
    """Encoder that caches token ids per word, making it many times faster than ``_TextEncoder``.

    Suitable for tokenizers that drop whitespace, ignore case and split letters from punctuation.
    Words made of ``_PLAIN_LETTERS`` are normalized per character and passed directly to the model.
    """

    def __init__(self, definition: str):
        self._plain = _TextEncoder(definition)
        self._tokenize = self._plain.tokenizer.model.tokenize
        pre_tokens = {
            letter: self._plain.model_input(letter) for letter in _PLAIN_LETTERS
        }
        normalized_letters = {
            letter: parts[0] for letter, parts in pre_tokens.items() if len(parts) == 1
        }
        self._spellings = str.maketrans(normalized_letters)
        self._is_plain = re.compile(f"[{''.join(normalized_letters)}]+").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        text = word.lstrip().decode()
        if self._is_plain(text):
            token_ids = _pack_ids(
                [token.id for token in self._tokenize(text.translate(self._spellings))]
            )
        else:
            token_ids = self._plain.ids(text)
        self[word] = token_ids
        return token_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        words, offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        return concat_binary_groups(
            pa.array(ids_per_word, pa.binary()).take(dict_encoded.indices), offsets
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's word offsets.

    Splits before each space, and between an ASCII letter and any byte up to ``?`` (control
    characters, digits and common punctuation). ASCII letters are lowercased unless a combining
    mark might follow.
    """
    data, text_offsets = flatten_binary(texts)
    is_letter = (data[:-1] | _LOWER_CASE_BIT) - ord("a") < 26
    lowercased = data.copy()
    lowercased[:-1] |= (is_letter & (data[1:] < 0x80)) * _LOWER_CASE_BIT
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) | is_letter & (data[1:] <= ord("?"))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(lowercased, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _select_encoder_class(definition: str) -> type[_TextEncoder | _CachedWordEncoder]:
    probe = pa.array([_PROBE_TEXT])
    outputs_match = _CachedWordEncoder(definition).encode(probe) == _TextEncoder(
        definition
    ).encode(probe)
    return _CachedWordEncoder if outputs_match else _TextEncoder


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into chunks of up to ``max_tokens``.

    Returns the key, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids``; other columns are ignored. Null or empty text yields one chunk
    containing only ``end_id``. Null keys are preserved, and duplicate rows are chunked separately.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_class = _select_encoder_class(definition)
    # Python workers reuse broadcast values across tasks, which also preserves the word cache.
    worker_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = encoder_class(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        for batch in batches:
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["text"]), 2 * BLOCK_BYTES
            ):
                token_ids = encoder.encode(batch["text"][batch_slice])
                data, offsets = flatten_binary(
                    pc.binary_join_element_wise(token_ids, _pack_ids([end_id]), b"")
                )
                chunk_counts = -(-np.diff(offsets) // (max_tokens * ID_BYTES))
                row_indices = parent_indices(chunk_counts)
                chunk_indices = concat_ranges(0, chunk_counts)
                chunk_offsets = np.append(
                    offsets[row_indices] + chunk_indices * max_tokens * ID_BYTES,
                    len(data),
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][batch_slice].take(row_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * max_tokens,
                        "length": np.diff(chunk_offsets) // ID_BYTES,
                        "token_ids": binary_array(data, chunk_offsets),
                    }
                )

    valid_text = F.coalesce(F.make_valid_utf8(text_col), F.lit(""))
    texts_df = docs_df.select(F.col(key_col).alias("key"), valid_text.alias("text"))
    output_schema = f"key {texts_df.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(tokenize_partition, output_schema).withColumnRenamed(
        "key", key_col
    )
