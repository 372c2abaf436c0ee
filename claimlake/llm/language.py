"""Language identification that labels the spans of mixed-language text.

Candidate languages for each word are filtered by script and scored with character n-grams.
Viterbi decoding then assigns one language per word, with a penalty for each language switch.
Training aggregates fixed-size counters in a single pass; prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    byte_lengths,
    list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
    struct_array,
)
from claimlake.llm.frames import (
    BLOCK_BYTES,
    map_text_batches,
    sum_counters,
    encode_utf8,
    with_struct_fields,
)
from claimlake.llm.scripts import SCRIPT_COUNT, Alphabet, Words, unicode_alphabet

UNDETERMINED = "und"
# Each language adds 0.5 MB to the model sent to the executors.
MAX_LANGUAGES = 256
# A script must exceed this fraction of a language's letters to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02

_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_LETTER_BATCH_SIZE = 2**18
_PREDICTION_SCHEMA = """
    lang string, score double,
    spans array<struct<start int, stop int, lang string, confidence double>>
"""


def _iter_ngram_hashes(words: Words) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each batch of words and the 1-, 2- and 3-gram hashes at each letter."""
    multiplier = np.uint32(0x9E3779B1)
    for word_slice in iter_batch_slices(words.lengths, _LETTER_BATCH_SIZE):
        offsets = words.offsets[word_slice.start : word_slice.stop + 1]
        letters = words.letters[offsets[0] : offsets[-1]]
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[offsets[:-1] - offsets[0]] = next_letters[
            offsets[1:] - offsets[0] - 1
        ] = ord(" ")
        unigrams = letters * multiplier
        bigrams = (unigrams + prev_letters) * multiplier
        trigrams = (bigrams + next_letters) * multiplier
        yield word_slice, np.stack([unigrams, bigrams, trigrams]) >> (
            32 - _NGRAM_HASH_BITS
        )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximise each text's total score minus switch penalties.

    ``scores`` has a row per word and a column per label; ``word_counts`` has an entry per text.
    Words are regrouped by position, longest text first, so that each step is vectorised across
    all texts.
    """
    rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    positions = concat_ranges(0, word_counts)
    offsets = counts_to_offsets(np.bincount(positions))
    packed_indices = offsets[positions] + np.repeat(rank, word_counts)
    totals = np.empty(scores.shape[::-1], scores.dtype)
    totals[:, packed_indices] = scores.T

    steps = list(
        zip(
            offsets[:-2].tolist(), offsets[1:-1].tolist(), np.diff(offsets)[1:].tolist()
        )
    )
    for prev_start, start, num_texts in steps:
        prev_scores = totals[:, prev_start : prev_start + num_texts]
        totals[:, start : start + num_texts] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    labels = totals.argmax(axis=0)
    within_penalty = totals >= totals.max(axis=0) - penalty
    for prev_start, start, num_texts in reversed(steps):
        next_labels = labels[start : start + num_texts]
        keep_label = within_penalty[
            next_labels, np.arange(prev_start, prev_start + num_texts)
        ]
        np.copyto(
            labels[prev_start : prev_start + num_texts], next_labels, where=keep_label
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model produced by ``train_language_model``.

    Attributes:
        languages: Labels in descending order of frequency; ties resolve to the earlier label.
        gram_scores: Log probability of each hashed n-gram (row) in each language (column).
        written_in: Whether each script (row) is used by each language (column).
        switch_penalty: Log-probability penalty for switching languages.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray
    switch_penalty: float
    alphabet: Alphabet

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the language, score and spans for each UTF-8 text in a batch."""
        words = self.alphabet.words(texts)
        word_counts = np.bincount(words.text, minlength=len(texts))
        known_script = self.written_in.any(axis=1)[words.script]
        scores = self._word_scores(words)
        scores[~known_script] = 0
        labels = viterbi_decode(scores, word_counts, self.switch_penalty)

        span_offsets = run_offsets(words.text, labels)
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        text_ids = words.text[first]
        span_labels = labels[first]
        span_scores = np.add.reduceat(scores, first).astype(float)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[np.arange(len(first)), span_labels] / likelihoods.sum(
            axis=1
        )

        weights = np.zeros((len(texts), len(self.languages)))
        lengths = words.lengths
        np.add.at(
            weights,
            (text_ids, span_labels),
            confidence * np.add.reduceat(lengths * known_script, first),
        )
        letter_counts = np.bincount(words.text, lengths, len(texts))
        names = pa.array([*self.languages, UNDETERMINED])
        spans = struct_array(
            start=words.start[first].astype(np.int32),
            stop=(words.start[last] + lengths[last]).astype(np.int32),
            lang=names.take(span_labels),
            confidence=confidence,
        )
        return struct_array(
            lang=names.take(
                np.where(word_counts, weights.argmax(axis=1), len(self.languages))
            ),
            score=weights.max(axis=1) / np.maximum(letter_counts, 1),
            spans=list_array(
                spans, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            ),
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        scores = np.empty((len(words.text), len(self.languages)), np.float32)
        for word_slice, ngrams in _iter_ngram_hashes(words):
            letter_scores = sum(
                self.gram_scores.take(hashes, axis=0) for hashes in ngrams
            )
            starts = words.offsets[word_slice] - words.offsets[word_slice.start]
            scores[word_slice] = np.add.reduceat(letter_scores, starts) / len(ngrams)
        scores[~self.written_in[words.script]] = -np.inf
        return scores


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    switch_penalty: float = 12.0,
) -> LanguageModel:
    """Train a model by counting scripts and character n-grams per language in the labelled rows.

    Rows with a null text or language are ignored, and duplicates are counted each time. With no
    labelled rows, the model predicts ``und`` with score 0 for every text.
    """
    train_df = labelled_df.filter(
        F.col(text_col).isNotNull() & (F.col(lang_col) != UNDETERMINED)
    )
    train_df = train_df.select(
        F.col(lang_col).alias("lang"), encode_utf8(text_col).alias("text")
    )
    lang_counts = train_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = tuple(row.lang for row in lang_counts.take(MAX_LANGUAGES + 1)) or (
        UNDETERMINED,
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_col} holds more than {MAX_LANGUAGES} languages."
        )
    alphabet = unicode_alphabet()
    num_langs = len(languages)
    size = (_NGRAM_BUCKETS + SCRIPT_COUNT) * num_langs

    def count_features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for batch_slice in iter_batch_slices(byte_lengths(batch["text"]), BLOCK_BYTES):
            words = alphabet.words(batch["text"][batch_slice])
            word_labels = labels[batch_slice][words.text]
            lengths = words.lengths
            script_indices = (
                _NGRAM_BUCKETS + words.script.astype(int)
            ) * num_langs + word_labels
            yield np.bincount(script_indices, lengths, size).astype(np.int64)
            for word_slice, ngrams in _iter_ngram_hashes(words):
                ngram_indices = ngrams * num_langs + np.repeat(
                    word_labels[word_slice], lengths[word_slice]
                )
                yield np.bincount(ngram_indices.ravel(), minlength=size)

    ngrams, scripts = np.split(
        sum_counters(train_df, count_features, size).reshape(-1, num_langs),
        [_NGRAM_BUCKETS],
    )
    # Smooth with the same probability floor for every language, so unseen n-grams favour none.
    probabilities = ngrams / np.maximum(ngrams.sum(axis=0), 1) + 0.01 / _NGRAM_BUCKETS
    written_in = scripts > MIN_SCRIPT_SHARE * scripts.sum(axis=0)
    return LanguageModel(
        languages,
        np.log(probabilities).astype(np.float32),
        written_in,
        switch_penalty,
        alphabet,
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans``; see ``identify_languages``."""
    return map_text_batches(model.identify, _PREDICTION_SCHEMA, text, 2 * BLOCK_BYTES)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, predicted independently from each row's full text.

    Each span covers code points ``[start, stop)`` and has a language and a confidence.
    ``lang_pred`` is the language with the most letters, weighted by span confidence, and
    ``score`` is that weight divided by the total letter count. Letters in scripts unknown to the
    model have zero weight; ties resolve to the more frequent language. Text that is null or has
    no letters gets ``und``, score 0 and no spans. Duplicate rows get identical predictions.
    """
    prediction = predict_language(text_col, model)
    return with_struct_fields(
        docs, prediction, lang_pred="lang", score="score", spans="spans"
    )
