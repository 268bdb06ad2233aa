"""Shared classifier utilities: holdout split, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is held out from training: one in five ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` for the given label column, excluding the held-out fold."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``label`` per ``doc_id``, ignoring nulls. Conflicts resolve to 1."""
    label = F.col("label").cast("int")
    valid_labels = labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic, uniform sample by ``doc_id`` of at most ``size`` distinct rows.

    The rows with the lowest hashes are selected. A prefilter limits the shuffle to about twice
    the requested number of rows.
    """
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    candidates = df.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(df.count(), 1)
    )
    return candidates.distinct().orderBy(id_hash).limit(size)


def join_document_text(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to a ``bounded_sample``, using a broadcast join to avoid shuffling ``docs``."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sigmoid_column(log_odds: Column) -> Column:
    """Apply the logistic function to a column."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Return the weights that minimise the summed logistic loss plus ``ridge / 2 * ||w||^2``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
