"""Rule ensemble tests: lasso optimality, rule recovery, edge cases and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm.frames import read_table
from claimlake.llm.quality_classifier import (
    filter_by_quality,
    compute_statistics,
    score_quality,
    train_quality_classifier,
)
from claimlake.llm.queries import document_quality_scores
from claimlake.llm.rule_ensemble import (
    fit_rule_ensemble,
    fit_logistic_lasso,
    generate_tree_rules,
)
from tests.comparing import get_query_plan, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    junk,
    prose,
    save,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_texts_df(
        spark, [*map(prose, range(80)), *map(junk, range(40)), None]
    )
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(121)]
    labels += [(0, 1), (1, None), (None, 0), (999, 1), (2, 7)]
    return train_quality_classifier(
        with_conflicting_columns(docs_df, "label"),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    design_matrix = np.column_stack([np.ones(500), rng.random((500, 12)) < 0.4])
    labels = rng.random(500) < 1 / (
        1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2])
    )
    penalties = np.array([0, *[6.0] * 12])
    weights = fit_logistic_lasso(design_matrix, labels, penalties)
    gradient = design_matrix.T @ (labels - 1 / (1 + np.exp(-design_matrix @ weights)))
    is_active = weights != 0
    assert gradient[is_active] == pytest.approx(
        (penalties * np.sign(weights))[is_active], abs=0.02
    )
    assert (np.abs(gradient[~is_active]) <= 6).all() and 3 <= is_active.sum() < 9


def test_recovers_and_compiles_known_conjunction(spark):
    features = dict(zip("abcd", np.random.default_rng(4).random((4, 2000))))
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(int)
    model = fit_rule_ensemble(features, labels)
    assert len(model.weights) < len(generate_tree_rules(features, labels, 24, 3)) / 5
    top_rule = max(model.weights, key=model.weights.get)
    assert {(condition.statistic, condition.above) for condition in top_rule} == {
        ("a", True),
        ("b", False),
    }
    assert " and ".join(map(str, top_rule)) in str(model)

    corners = [(0.1, 0.1, 0, 0), (0.1, 0.9, 1, 0), (0.9, 0.1, 0, 1), (0.9, 0.9, 1, 1)]
    features_df = make_df(spark, corners, "a double, b double, c double, d double")
    scores = to_sorted_tuples(features_df, "a", "b", model.probability(F.struct("*")))
    assert [score for *_, score in scores] == pytest.approx([0, 0, 1, 0], abs=0.05)


def test_computes_statistics_for_short_text():
    stats = compute_statistics(b"Aa b1 #.\nAa b1 #.\n\ncc")
    assert (stats.words, stats.word_length, stats.distinct_word_share) == (7, 2, 4 / 7)
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (1 / 7,) * 3
    assert (stats.repeated_line_share, stats.repeated_trigram_share) == (1 / 3, 1 / 5)


def test_classifies_unseen_texts_without_shuffle(spark, model):
    texts = [
        prose(199, 30_000),
        *map(prose, range(200, 219)),
        *map(junk, range(200, 208)),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, texts), "score", "statistics"
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )
    assert to_sorted_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in range(20)
    ]


def test_scores_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), prose(2), prose(2)]
    actual = to_sorted_tuples(
        score_quality(make_texts_df(spark, texts), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert all(
        0 < score < 1 and predicted == (score >= 0.3) for _, score, predicted in actual
    )
    assert actual[0][1] == actual[1][1] and actual[-1][1] == actual[-2][1]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(n, 1) for n in range(50)], 0.9)]
)
def test_score_falls_back_to_capped_sample_base_rate_without_both_classes(
    spark, labels, score
):
    docs_df = make_texts_df(spark, map(prose, range(50)))
    model = train_quality_classifier(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_rows=8
    )
    assert set(
        to_sorted_tuples(score_quality(docs_df, model), F.round("score", 9))
    ) == {(score,)}


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    scored_df = document_quality_scores(spark, data_dir).cache()
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    is_correct = to_sorted_tuples(
        labelled_df.filter("held_out"), F.col("quality") == F.col("predicted")
    )
    assert np.mean(is_correct) > 0.97

    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_dir = save(
        tmp_path,
        documents=read_table(spark, data_dir, "documents"),
        labels=flipped_labels_df,
    )
    assert to_sorted_tuples(
        document_quality_scores(spark, flipped_dir)
    ) == to_sorted_tuples(scored_df)
