"""Language identification tests: Viterbi vs. brute force, spans, edge cases, held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm.frames import read_table
from claimlake.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from claimlake.llm.queries import document_languages
from tests.comparing import get_query_plan, collect_rows, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    prose,
    save,
    make_texts_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(10)]
    rows += [(prose(10), "en"), (None, "xx"), (prose(11), None)]
    return train_language_model(make_df(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_brute_force_optimum(penalty):
    counts = np.array([5, 0, 1, 7, 5, 2])
    scores = np.random.default_rng(1).normal(size=(counts.sum(), 3))
    scores[::4, 0] = -np.inf
    labels = viterbi_decode(scores, counts, penalty)

    for start, stop in pairwise([0, *np.cumsum(counts)]):

        def score_path(path):
            switches = sum(previous != current for previous, current in pairwise(path))
            return scores[range(start, stop), list(path)].sum() - penalty * switches

        best_score = max(map(score_path, product(range(3), repeat=stop - start)))
        assert score_path(labels[start:stop]) == pytest.approx(best_score)


def test_mixed_text_spans_end_at_language_boundaries(spark, model):
    parts = [
        prose(50, 30, "de"),
        prose(51, 80, "es"),
        prose(52, 2, "ru"),
        prose(53, 20, "en"),
    ]
    text = "😀 " + " ".join(parts)
    (result,) = collect_rows(identify_languages(make_texts_df(spark, [text]), model))
    assert [span["lang"] for span in result["spans"]] == ["de", "es", "ru", "en"]
    assert [
        text[span["start"] : span["stop"]] + "." for span in result["spans"]
    ] == parts
    assert result["lang_pred"] == "es" and 0.5 < result["score"] < 0.7


def test_single_short_foreign_word_does_not_split_span(spark, model):
    texts_df = make_texts_df(spark, [f"{prose(60, 20)} der {prose(61, 20)}", "der"])
    result_df = identify_languages(texts_df, model)
    assert to_sorted_tuples(result_df, "doc_id", "spans.lang") == [
        (0, ["en"]),
        (1, ["de"]),
    ]


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "語語語", "́", prose(70, 60_000, "de"), "ü" * 700_000]
    actual = to_sorted_tuples(
        identify_languages(make_texts_df(spark, texts), model).drop("spans")
    )
    for _, text, lang, score in actual:
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert [row[2:] for row in actual[-4:]] == [
        ("en", 0),
        ("und", 0),
        ("de", 1),
        ("de", 1),
    ]


def test_handles_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = make_df(
        spark, [(None, prose(80, lang="es"))] * 2, "doc_id long, text string"
    )
    result_df = identify_languages(
        with_conflicting_columns(docs_df, "Score", "lang"), model
    )
    assert (
        to_sorted_tuples(result_df, "row", "lang", "lang_pred", "score")
        == [("mine", "mine", "es", 1)] * 2
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(
        make_texts_df(spark, [prose(1), None]), untrained_model
    )
    assert to_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0)] * 2
    assert to_sorted_tuples(
        identify_languages(make_texts_df(spark, [None]), model), "spans"
    ) == [([],)]
    assert identify_languages(make_texts_df(spark, []), model).count() == 0


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    result_df = document_languages(spark, str(data_root / "sf0.01")).cache()
    labelled_df = result_df.join(docs_df, "doc_id")
    is_correct = to_sorted_tuples(
        labelled_df.filter("held_out"), F.col("lang") == F.col("lang_pred")
    )
    assert np.mean(is_correct) > 0.98

    masked_lang = F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    masked_dir = save(
        tmp_path,
        documents=labelled_df.withColumn("lang", masked_lang).select(docs_df.columns),
    )
    assert to_sorted_tuples(
        document_languages(spark, masked_dir).drop("spans")
    ) == to_sorted_tuples(result_df.drop("spans"))
