"""Tests for the quality and toxicity classifiers: held-out accuracy and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pytest

from channelhouse.llm import queries, tables
from channelhouse.llm.quality import fit_preferences, fit_quality, score_quality
from channelhouse.llm.toxicity import (
    Examples,
    drop_toxic,
    fit_toxicity,
    fit_toxicity_from_labels,
    minimise_pu_risk,
    score_toxicity,
)
from channelhouse.llm.training import get_training_labels
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, generate_text(1, 40)),
    (-3, generate_text(1, 40)),
    (-3, generate_text(1, 40)),
]


def labels(spark, pairs):
    return create_df(spark, "doc_id bigint, label int", list(pairs))


@pytest.mark.parametrize(
    "query, label, rare, cutoff",
    [
        (queries.quality_scores, "quality", 0, 0.3),
        (queries.toxicity_scores, "toxic", 1, 0.5),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_precision_and_recall_on_minority_class(
    spark, samples, query, label, rare, cutoff
):
    data_dir = f"{samples}/sf0.1"
    true_labels = dict(rows(tables.labels(spark, data_dir), "doc_id", label))
    confusion_matrix = Counter()
    scored_rows = rows(query(spark, data_dir))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= cutoff)
        if held_out and doc_id in true_labels:
            confusion_matrix[true_labels[doc_id] == rare, predicted == rare] += 1
    true_positives = confusion_matrix[True, True]
    assert len(scored_rows) == tables.read_documents(spark, data_dir).count()
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.9
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.95


def test_training_labels_exclude_held_out_rows(spark):
    train_df = get_training_labels(
        labels(spark, ((i, 1) for i in [*range(50), None])), "label"
    )
    assert rows(train_df, "doc_id") == [
        (i,) for i in range(50) if zlib.crc32(str(i).encode()) % 5
    ]


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    a, b = rng.integers(5000, size=(2, 20_000))
    a_wins = rng.logistic(size=20_000) < (features[a] - features[b]) @ true_weights
    weights = fit_preferences(features, np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_quality_handles_edge_cases_and_custom_reject_share(spark):
    # The low-quality documents are synthetic, deliberately garbled text.
    texts = [
        generate_text(n, 20 + n).replace(" ", " " if n % 4 else " ### ")
        for n in range(100)
    ]
    labels_df = labels(
        spark, [*((n, int(n % 4 > 0)) for n in range(60)), (1, 1), (70, None), (999, 0)]
    )
    model = fit_quality(
        create_documents_df(spark, texts + EDGE_CASE_ROWS), labels_df, max_labelled=50
    )
    edge_case_df = create_documents_df(
        spark, [*texts, *EDGE_CASE_ROWS, (-4, "### w1 " * 100_000)]
    )
    scored_df = score_quality(
        with_conflicting_columns(edge_case_df, "score", "strength"), model
    )
    rejected_ids = sorted(
        doc_id for (doc_id,) in rows(scored_df.filter("predicted = 0"), "doc_id")
    )
    assert rejected_ids == [-4, -2, -1, *range(0, 100, 4)] and scored_df.count() == 106
    median_cutoff_df = score_quality(
        create_documents_df(spark, texts), model, reject_share=0.5
    )
    assert median_cutoff_df.filter("predicted = 0").count() == pytest.approx(50, abs=3)


def test_toxicity_model_learns_from_few_positive_labels(spark):
    # "grobble" is a placeholder for an insult, with a different suffix in each document.
    texts = [
        generate_text(n, 40) + ("" if n % 5 else f" grobble{n} GROBBLES{n}!")
        for n in range(400)
    ]
    labels_df = labels(
        spark, [*((n, int(n % 5 == 0)) for n in range(150)), (0, 1), (200, None)]
    )
    long_text = " ".join(texts[::5] * 30)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *EDGE_CASE_ROWS, (-4, long_text)]), "score"
    )
    model = fit_toxicity_from_labels(docs_df, labels_df, max_confirmed=25)
    scored_df = score_toxicity(docs_df, model)
    assert_conflicting_columns_preserved(scored_df)
    flagged_ids = sorted(
        doc_id for (doc_id,) in rows(scored_df.filter("predicted = 1"), "doc_id")
    )
    assert flagged_ids == [-4, *range(0, 400, 5)]
    assert rows(drop_toxic(docs_df, model), "score") == [("mine",)] * 325


def test_sharded_training_is_independent_of_partitioning(spark):
    # "grobble" is a placeholder for an insult. A third of the rows are duplicates with a null id.
    texts = [
        generate_text(n, 40) + ("" if n % 5 else " grobble grobble") for n in range(600)
    ]
    texts += [(None, generate_text(1000, 40))] * 300
    positives_df = labels(spark, [(n, 1) for n in range(0, 200, 5)])
    docs_df = create_documents_df(spark, texts)
    single_partition_df = create_documents_df(spark, texts, partitions=1)
    model, single_partition_model = (
        fit_toxicity(df, positives_df, 120 / 900, shard_rows=200)
        for df in (docs_df, single_partition_df)
    )
    assert model.bias == single_partition_model.bias and np.array_equal(
        model.weights, single_partition_model.weights
    )
    flagged_rows = rows(
        score_toxicity(docs_df, model).filter("predicted = 1"), "doc_id"
    )
    assert sorted(flagged_rows) == [(n,) for n in range(0, 600, 5)]


def test_count_weights_are_equivalent_to_repeated_rows():
    def fit(feature_indices, is_positive, counts=1):
        row_indices = np.arange(len(feature_indices))
        values = np.ones(len(feature_indices))
        return np.append(
            *minimise_pu_risk(
                Examples(row_indices, feature_indices, values, is_positive, counts),
                3,
                0.2,
            )
        )

    feature_indices = np.array([0, 1, 0, 2])
    is_positive = np.arange(4) < 2
    counts = np.array([5, 1, 8, 20])
    expected = fit(np.repeat(feature_indices, counts), np.repeat(is_positive, counts))
    assert fit(feature_indices, is_positive, counts) == pytest.approx(expected)


def test_pu_risk_stays_nearly_non_negative_when_model_can_overfit():
    indices = np.arange(500)
    is_positive = indices < 100
    weights, bias = minimise_pu_risk(
        Examples(indices, indices, np.ones(500), is_positive), 500, 0.3
    )
    probabilities = 1 / (1 + np.exp(-weights - bias))
    assert (
        probabilities[~is_positive].mean() - 0.3 * probabilities[is_positive].mean()
        > -0.02
    )


@pytest.mark.parametrize("texts", [[], ["a text"]], ids=["no documents", "no labels"])
def test_handles_empty_training_data(spark, texts):
    docs_df = create_documents_df(spark, texts)
    empty_labels_df = labels(spark, [])
    assert score_quality(docs_df, fit_quality(docs_df, empty_labels_df)).count() == len(
        texts
    )
    assert drop_toxic(
        docs_df, fit_toxicity_from_labels(docs_df, empty_labels_df)
    ).count() == len(texts)
