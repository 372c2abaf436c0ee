"""Quality rule tests: counts vs. a Python reference, and the label model vs. known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm.frames import read_table
from claimlake.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    VotingRule,
    fit_label_model,
    score_quality_by_rules,
    compute_text_metrics,
)
from claimlake.llm.queries import document_quality_votes
from tests.comparing import get_query_plan, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(5)
    alphabet = [
        "a",
        "b",
        "A",
        "😀",
        "<",
        "|",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        prose(1, 100_000),
        "a " * 50_000,
    ]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(
            make_texts_df(spark, texts), "words", "body", "n_words"
        )
    )
    expected = [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert not re.search("Exchange|Python|Arrow", get_query_plan(metrics_df))


def test_label_model_recovers_known_accuracies():
    rng = np.random.default_rng(6)
    is_good = rng.random(40_000) < 0.7
    accuracies = np.array([0.97, 0.9, 0.85, 0.9, 0.8, 0.55])
    is_correct = rng.random((len(is_good), 6)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 6)
    for estimated in (
        [accuracy.on_good[GOOD], accuracy.on_bad[BAD]] for accuracy in model.accuracies
    ):
        assert estimated == pytest.approx([0.8 * accuracies[0]] * 2, abs=0.02)
        accuracies = accuracies[1:]
    assert (
        model.posterior([GOOD, 0, 0, 0, 0, BAD])
        > 0.9
        > model.posterior([BAD, 0, 0, 0, 0, GOOD])
    )


def test_unreliable_rule_is_outvoted_and_low_quality_texts_are_rejected(spark):
    docs_df = make_texts_df(spark, [*map(prose, range(300)), *map(junk, range(60))])
    scored_df = score_quality_by_rules(
        docs_df, rules=[*RULES, VotingRule("whim", bad="word_chars % 3 = 0")]
    )
    assert to_sorted_tuples(scored_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(300)
    ]
    assert scored_df.filter("kept AND votes.whim = -1").count() > 50


@pytest.mark.parametrize("clean", [1, 40])
def test_keeps_all_documents_in_clean_corpus(spark, clean):
    scored_df = score_quality_by_rules(make_texts_df(spark, map(prose, range(clean))))
    assert scored_df.filter("kept").count() == clean


def test_base_thresholds_and_edge_case_texts(spark):
    repeated_passage = prose(1, 25)
    texts = [
        prose(2, 50),
        prose(2, 50),
        f"{repeated_passage} {prose(3, 50)} {repeated_passage}",
    ]
    texts += [
        prose(2, 49),
        f"{repeated_passage} {prose(3, 49)} {repeated_passage}",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality_by_rules(
        with_conflicting_columns(make_texts_df(spark, texts), "kept", "votes")
    )
    expected = [
        (doc_id, doc_id > 2, doc_id <= 2, "mine") for doc_id in range(len(texts))
    ]
    assert (
        to_sorted_tuples(scored_df, "doc_id", "base_failed", "kept", "row") == expected
    )


def test_rule_predictions_match_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = (
        document_quality_votes(spark, data_dir)
        .filter("NOT base_failed")
        .drop("quality")
    )
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert (
        np.mean(to_sorted_tuples(labelled_df, F.col("kept") == (F.col("quality") == 1)))
        > 0.99
    )
