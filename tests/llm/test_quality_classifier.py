"""Test the rule ensemble's sparsity, held-out accuracy and parity with its column expression."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bedledger.llm import queries
from bedledger.llm.logistic import sigmoid
from bedledger.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from bedledger.llm.rule_ensemble import fit_rule_ensemble, evaluate_rule
from bedledger.llm.text_statistics import text_statistics
from tests.comparing import collect_tuples
from tests.llm.corpus import create_documents_df, generate_junk_text, prose, split_words


def create_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(pa.table([*zip(*rows)] or [[], []], schema))


def test_held_out_accuracy_on_sample_corpus(spark, corpus_folder):
    labels_df = queries.read(spark, corpus_folder, "labels")
    scores_df = (
        queries.quality_scores(spark, corpus_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.predicted == row.quality for row in scores_df.collect()]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 80


def test_sparse_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    features = dict(
        zip(("a", "b", "c", "noise"), np.random.default_rng(0).random((4, 4000)))
    )
    y_true = (
        (features["a"] > 0.3) & (features["b"] <= 0.6) | (features["c"] > 0.9)
    ).astype(int)
    train_features = {name: values[:3000] for name, values in features.items()}
    model = fit_rule_ensemble(
        train_features, y_true[:3000], trees=40, depth=3, lasso=2e-3, seed=0
    )
    expected = sigmoid(
        model.intercept
        + sum(w * evaluate_rule(r, features) for r, w in model.weights.items())
    )
    assert ((expected > 0.5) == y_true)[3000:].mean() > 0.98
    assert 2 <= len(model.weights) <= 40
    assert " and " in str(model)
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(F.struct("*"))
    )
    assert [score for (score,) in collect_tuples(scores_df)] == pytest.approx(expected)


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = create_documents_df(spark, [(1, "Go go go |\n\nGo go go |\nSTOP 12!")])
    assert docs_df.select(text_statistics(spark, F.col("text"))).first()[
        0
    ].asDict() == pytest.approx(
        {
            "n_words": 10,
            "mean_word_length": 2.1,
            "words_per_line": 10 / 3,
            "distinct_word_share": 0.5,
            "top_word_share": 0.3,
            "stutter_share": 0.2,
            "repeated_trigram_share": 2 / 8,
            "repeated_line_share": 1 / 3,
            "short_word_share": 0.9,
            "letterless_word_share": 0.3,
            "plain_word_share": 0.6,
            "capital_share": 6 / 31,
            "digit_share": 2 / 31,
            "punctuation_share": 0,
            "exclamation_share": 1 / 31,
            "symbol_share": 2 / 31,
        }
    )


def test_model_fit_on_capped_sample_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(n, prose(n) if n % 3 else generate_junk_text(n)) for n in range(600)]
    )
    labels_df = create_labels_df(
        spark, [*((n, int(n % 3 > 0)) for n in range(900)), (None, 1), (5, None)]
    )
    model = fit_quality_model(docs_df, labels_df, max_training_rows=200)
    assert model == fit_quality_model(
        docs_df.repartition(3), labels_df, max_training_rows=200
    )
    assert {row.doc_id for row in drop_low_quality(docs_df, model).collect()} == {
        n for n in range(600) if n % 3
    }


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (3, 0), (7, 1), (10, 1), (9, 7)]]
)
def test_model_without_negative_examples_accepts_edge_case_rows_with_words(
    spark, odd_docs, odd_rows, labels
):
    model = fit_quality_model(odd_docs, create_labels_df(spark, labels))
    expected = [(doc_id, int(bool(split_words(text)))) for doc_id, text, *_ in odd_rows]
    assert (
        collect_tuples(score_quality(odd_docs, model), "doc_id", "predicted")
        == expected
    )
    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, is_accepted in expected if is_accepted
    ]


def test_duplicate_rows_do_not_skew_training_sample(spark):
    rows = [(n, generate_junk_text(n // 2) if n % 2 else prose(n)) for n in range(40)]
    labels_df = spark.range(40).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    baseline_model, model_with_duplicates = (
        fit_quality_model(
            create_documents_df(spark, train_rows), labels_df, max_training_rows=40
        )
        for train_rows in (rows, rows + rows[:3] * 100)
    )
    assert model_with_duplicates == baseline_model
