"""Tests for the boosted trees and for the quality classifier against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import quality, queries
from feedgauge.llm.boosting import BoostingConfig, fit_boosted_trees, sigmoid
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_rows,
    make_corpus_df,
)
from tests.tables import assert_same_rows, collect_sorted_rows, get_sample_dir


def make_labels_df(spark, rows):
    return make_corpus_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_trees_learn_feature_interaction_and_vectorized_scores_match_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=60, feature_share=1)
    )
    probabilities = model.probabilities(features[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(row: np.ndarray, tree: int) -> float:
        node = 0
        num_internal_nodes = model.features.shape[1]
        while node < num_internal_nodes:
            node = 2 * node + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            )
        return model.leaves[tree, node - num_internal_nodes]

    expected = [
        sigmoid(model.base + sum(traverse_tree(row, tree) for tree in range(60)))
        for row in features[2000:2050]
    ]
    assert probabilities[:50] == pytest.approx(expected)


def test_document_statistics_for_short_text():
    statistics = quality.compute_document_statistics(
        pa.array([None, "go go go NOW!\nété.\nété.", ""])
    )
    assert all(values[0] == values[2] == 0 for values in statistics.values())
    expected = {
        "characters": 23,
        "upper_case": 3 / 23,
        "beyond_ascii": 4 / 23,
        "words": 6,
        "word_length": 3,
        "distinct_words": 3 / 6,
        "commonest_word": 2 / 6,
        "doubled_words": 3 / 6,
        "repeated_word_pairs": 1 / 6,
        "lines_with_full_stop": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_held_out_predictions_match_labels(spark):
    true_labels = dict(sample_rows("sf0.1", "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, get_sample_dir("sf0.1")).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.97


def test_ignores_invalid_labels_and_scores_edge_cases(spark):
    # Odd-numbered documents are synthetic spam.
    training_rows = [
        (100 + n, "BUY!! NOW!! " * (5 + n) if n % 2 else random_text(n, 10 + 3 * n))
        for n in range(40)
    ]
    docs_df = make_documents_df(spark, training_rows + edge_case_rows())
    valid_labels = [(100 + n, 1 - n % 2) for n in range(40)]
    invalid_labels = [(None, 1), (1, None), (2, 0), (2, 1), (999, 0), (3, 7)]
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, valid_labels * 2 + invalid_labels)
    )
    assert np.array_equal(
        model.leaves,
        quality.fit_quality_model(docs_df, make_labels_df(spark, valid_labels)).leaves,
    )

    scores = collect_sorted_rows(
        docs_df.select("doc_id", quality.quality_score("text", model))
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[-(2**63)] == dict(scores)[-1]
    )
    filtered_df = quality.filter_by_quality_score(docs_df, model)
    assert_same_rows(
        filtered_df.where("doc_id BETWEEN 100 AND 200").select("doc_id", "text"),
        training_rows[::2],
    )
    assert_preserves_input_columns(filtered_df, docs_df)


@pytest.mark.parametrize(("examples", "odds"), [(0, 1), (5, 6)])
def test_training_set_size_is_capped(spark, examples, odds):
    docs_df = make_documents_df(spark, enumerate("abcdefghij"))
    labels_df = make_labels_df(spark, [(n, 1) for n in range(10)])
    assert np.exp(
        quality.fit_quality_model(docs_df, labels_df, examples).base
    ) == pytest.approx(odds)
