"""Quality scoring with a small, interpretable rule ensemble over text statistics.

The rules are fitted to a bounded sample of labelled documents. Scoring is a single pass with no
shuffle: tasks compute statistics over each full text, and the compiled rules run in the JVM.
"""

import string
from collections import Counter
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import struct_array
from claimlake.llm.frames import (
    hash_sample,
    map_text_batches,
    stored,
    unnest_row,
    nest_row,
)
from claimlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Maximum number of labelled rows collected to the driver for training (15 numbers per row).
MAX_TRAINING_ROWS = 20_000
ACCEPT_THRESHOLD = 0.3

_PROSE_PUNCTUATION = b".,;:'\"()-"
_CAPITALS = list(string.ascii_uppercase.encode())
_LETTERS = list(string.ascii_letters.encode())
_DIGITS = list(string.digits.encode())
_SYMBOLS = list(string.punctuation.encode().translate(None, _PROSE_PUNCTUATION + b"!?"))


class TextStatistics(NamedTuple):
    """Text features available to the rules.

    Lengths and character ratios are measured in bytes. Distinct words are counted per 100-word
    chunk; otherwise every long text would look repetitive.
    """

    words: float
    word_length: float
    line_length: float
    letter_share: float
    capital_share: float
    digit_share: float
    symbol_share: float
    punctuation_share: float
    exclamation_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_trigram_share: float
    repeated_line_share: float
    sentence_line_share: float


def compute_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 text. All values are 0 if it has no words."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    distinct_words = sum(len(set(chunk)) for chunk in batched(words, 100))
    trigram_count = max(len(words) - 2, 0)
    distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    non_whitespace_bytes = len(text) - histogram[list(string.whitespace.encode())].sum()
    byte_ratios = histogram / max(non_whitespace_bytes, 1)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return TextStatistics(
        words=len(words),
        word_length=non_whitespace_bytes / word_count,
        line_length=non_whitespace_bytes / line_count,
        letter_share=byte_ratios[_LETTERS].sum() + byte_ratios[128:].sum(),
        capital_share=byte_ratios[_CAPITALS].sum(),
        digit_share=byte_ratios[_DIGITS].sum(),
        symbol_share=byte_ratios[_SYMBOLS].sum(),
        punctuation_share=byte_ratios[list(_PROSE_PUNCTUATION)].sum(),
        exclamation_share=byte_ratios[list(b"!?")].sum(),
        distinct_word_share=distinct_words / word_count,
        top_word_share=max(Counter(words).values(), default=0) / word_count,
        repeated_trigram_share=(trigram_count - distinct_trigrams)
        / max(trigram_count, 1),
        repeated_line_share=(len(lines) - len(set(lines))) / line_count,
        sentence_line_share=sum(line[-1] in b".!?" for line in lines) / line_count,
    )


def text_statistics(text: Column | str) -> Column:
    """Return the ``TextStatistics`` of a text column as a struct. Null text is treated as empty."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        features = np.array(
            [compute_statistics(text) for text in texts.to_pylist()], float
        )
        return struct_array(**dict(zip(TextStatistics._fields, features.T)))

    return map_text_batches(
        compute_batch_statistics,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
        text,
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit a rule ensemble to at most ``max_rows`` labelled documents, sampled by key hash.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. Duplicate
    labels count once, and a document with both labels counts once for each. If there are no labels,
    every text scores 0.5.
    """
    valid_labels = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("key").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    sampled_labels = F.broadcast(hash_sample(valid_labels, "key", max_rows))
    examples = docs.select(
        F.col(key_col).alias("key"), F.col(text_col).alias("text")
    ).join(sampled_labels, "key")
    with_statistics = examples.select(
        "key", "label", text_statistics("text").alias("statistics")
    )
    # The join can fan out when a key has multiple texts, so apply the row limit again.
    deduplicated = stored(
        with_statistics.distinct().select(F.struct("*").alias("example"))
    )
    training_sample = hash_sample(deduplicated, "example", max_rows)
    table = training_sample.select("example.label", "example.statistics.*").toArrow()
    features = {name: table[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(features, table["label"].to_numpy())


def _with_score(docs: DataFrame, model: RuleEnsemble, text_col: str) -> DataFrame:
    with_statistics = nest_row(docs, statistics=text_statistics(text_col))
    return with_statistics.withColumn("score", model.probability(F.col("statistics")))


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    text_col: str = "text",
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, so duplicate rows score the same. Null text is treated as empty.
    """
    predicted = (F.col("score") >= threshold).cast("int")
    return unnest_row(
        _with_score(docs, model, text_col), score="score", predicted=predicted
    )


def filter_by_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    text_col: str = "text",
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, with only the input columns."""
    return unnest_row(
        _with_score(docs, model, text_col).filter(F.col("score") >= threshold)
    )
