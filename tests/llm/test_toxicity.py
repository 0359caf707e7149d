"""Tests for the classifier chain on held-out documents. Toxic words are injected into synthetic texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from doorstep.llm.toxicity import (
    keyword_category_labels,
    fit_chain,
    score_toxicity,
    train_chain,
)
from doorstep.sources.files import load_table
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset, table

TEXT_SUFFIXES = ["", "", "", "You IDIOT!", "such scum", "grrblat"]


def create_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def test_learns_categories_and_non_keyword_terms_with_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id + 200, 40)} {TEXT_SUFFIXES[doc_id % 6]}")
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 6 > 2)) for doc_id in range(180)]
    labels += [
        (3, 0),
        (3, 1),
        (181, None),
        (None, 1),
        (777, 1),
        *[(doc_id, 0) for doc_id in range(9001, 9013)],
    ]
    documents_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    scores = score_toxicity(
        documents_df,
        train_chain(
            documents_df, create_labels_df(spark, labels), keyword_category_labels()
        ),
    ).collect()
    assert to_multiset([row.doc_id] for row in scores) == to_multiset(
        documents_df.select("doc_id")
    )
    for row in scores:
        suffix_index = row.doc_id % 6 if row.doc_id in range(240) else 0
        assert (row.p_insult > 0.5, row.p_degradation > 0.5, row.is_toxic) == (
            suffix_index == 3,
            suffix_index == 4,
            suffix_index > 2,
        )
        assert row.p_threat < 0.01


def test_high_precision_and_recall_on_held_out_documents(spark, large_dir):
    documents_df, labels_df = (
        load_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    chain = train_chain(
        documents_df,
        labels_df.filter(~is_held_out),
        keyword_category_labels(),
        max_rows=2_500,
    )
    predictions_df = score_toxicity(documents_df, chain).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    confusion_matrix = to_multiset(predictions_df.select("toxic", "is_toxic"))
    tp = confusion_matrix[1, True]
    assert (
        tp / (tp + confusion_matrix[1, False]) > 0.9
        and tp / (tp + confusion_matrix[0, True]) > 0.9
    )


@pytest.mark.parametrize("generalises", [True, False])
def test_downstream_model_uses_upstream_prediction_only_if_it_generalises_out_of_fold(
    generalises,
):
    labels = np.tile([1.0, 0.0, 0.0], 40)
    feature_row_indices = (
        [np.flatnonzero(labels)] if generalises else [np.array([i]) for i in range(120)]
    )
    word_features = [
        (row_indices, np.ones(len(row_indices))) for row_indices in feature_row_indices
    ]
    _, downstream_weights = fit_chain(
        word_features, np.array([labels, labels]), np.ones(120), np.arange(120) % 4
    )
    assert (downstream_weights[-2] > 0.5) == generalises


def test_predicts_non_toxic_when_trained_without_labels(spark):
    documents_df = create_documents_df(spark, [(1, "idiot")])
    chain = train_chain(
        documents_df, create_labels_df(spark, []), keyword_category_labels()
    )
    assert not score_toxicity(documents_df, chain).first().is_toxic
