"""Score documents for quality with a Bradley-Terry model.

Document a is preferred to b with probability ``sigmoid(strength(a) - strength(b))``, where strength
is linear in the text's features. The model is therefore fitted with logistic loss on the feature
differences of preference pairs. Strengths only rank documents; the threshold between good and bad
is a quantile of the strengths over the whole corpus.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import training
from channelhouse.llm.workers import apply_text_udf
from channelhouse.sources.scratch import staged_table

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
PUNCTUATION = np.array(list(string.punctuation.encode()))
SYMBOLS = np.setdiff1d(PUNCTUATION, list(b".,"))
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES],
    float,
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
# Strengths are quantized so that their exact histogram has a bounded number of rows.
STRENGTH_STEP, STRENGTH_LIMIT = 1 / 256, 64.0


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights``, plus the ``slope`` and ``offset`` that map a strength to log odds."""

    weights: np.ndarray
    centre: np.ndarray
    slope: float
    offset: float

    def strength(self, text: bytes) -> float:
        """Return the text's Bradley-Terry strength. Blank texts get the minimum."""
        if not text.strip():
            return -STRENGTH_LIMIT
        return float((text_features(text) - self.centre) @ self.weights)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    num_pairs: int = 40_000,
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``max_labelled`` documents using ``labels`` (``doc_id, label``; 1 is good).

    The preferences are ``num_pairs`` random pairs of one good and one bad document. Null labels and
    labels without a matching document are ignored. If either class is missing, the feature weights
    are all zero.
    """
    sample = training.bounded_sample(training.clean_labels(labels), max_labelled, seed)
    features_col = apply_text_udf(
        docs.sparkSession, text_features, "array<double>"
    ).alias("features")
    examples = staged_table(
        training.join_document_text(sample, docs).select(
            "doc_id", "label", features_col
        )
    )
    examples = examples.orderBy("doc_id", "features").limit(max_labelled).toArrow()
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(examples), len(text_features(b"")))
    return fit_examples(features, examples["label"].to_numpy() == 1, num_pairs, seed)


def fit_examples(
    features: np.ndarray, is_good: np.ndarray, num_pairs: int, seed: int
) -> QualityModel:
    """Fit strengths on pairs sampled from labelled rows, then calibrate them against the labels."""
    weights = centre = np.zeros(features.shape[1])
    if is_good.any() and not is_good.all():
        choice = np.random.default_rng(seed).choice
        preferred = choice(np.flatnonzero(is_good), num_pairs)
        rejected = choice(np.flatnonzero(~is_good), num_pairs)
        weights = fit_preferences(features, preferred, rejected)
        centre = features.mean(axis=0)
    design_matrix = np.column_stack(
        [(features - centre) @ weights, np.ones(len(is_good))]
    )
    slope, offset = training.fit_logistic(design_matrix, is_good, ridge=0.01)
    return QualityModel(weights, centre, max(float(slope), 1e-3), float(offset))


def fit_preferences(
    features: np.ndarray, preferred: np.ndarray, rejected: np.ndarray
) -> np.ndarray:
    """Fit Bradley-Terry weights from paired ``preferred`` and ``rejected`` row indices.

    The ridge penalty is scaled to the number of documents rather than pairs, since more pairs of
    the same documents add little information.
    """
    scale = features.std(axis=0) + 0.01
    differences = (features[preferred] - features[rejected]) / scale
    ridge = len(preferred) / len(features)
    return training.fit_logistic(differences, np.ones(len(preferred)), ridge) / scale


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    reject_share: float | None = None,
    cutoff: float = 0.3,
) -> DataFrame:
    """Score every row, returning only ``doc_id, strength, score, predicted``.

    The threshold is the ``reject_share`` quantile of all strengths; by default, that share is the
    fraction of bad documents the model expects. ``score`` increases with strength from 0 to 1 and
    equals ``cutoff`` at the threshold. ``predicted`` is 1 at or above the threshold.

    Identical texts get identical scores; null and empty texts get the lowest. Ids may be null or
    duplicated.
    """
    strength = apply_text_udf(docs.sparkSession, model.strength, "double")
    clipped = F.least(
        F.greatest(strength, F.lit(-STRENGTH_LIMIT)), F.lit(STRENGTH_LIMIT)
    )
    rounded = F.rint(clipped / STRENGTH_STEP) * STRENGTH_STEP
    strengths_df = staged_table(docs.select("doc_id", rounded.alias("strength")))

    margin = model.slope * (
        F.col("strength") - _compute_threshold(strengths_df, model, reject_share)
    )
    score = training.sigmoid_column(margin + math.log(cutoff / (1 - cutoff)))
    return strengths_df.withColumns(
        {"score": score, "predicted": (score >= cutoff).cast("int")}
    )


def _compute_threshold(
    strengths_df: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return the midpoint between adjacent strengths that best matches the share to reject."""
    histogram = sorted(strengths_df.groupBy("strength").count().collect())
    if not histogram:
        return 0.0
    strengths, counts = np.array(histogram).T
    if reject_share is None:
        reject_count = counts @ training.sigmoid(
            -model.slope * strengths - model.offset
        )
    else:
        reject_count = reject_share * counts.sum()
    edges = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
    split_index = np.abs(np.append(0, np.cumsum(counts)) - reject_count).argmin()
    return float(edges[split_index : split_index + 2].mean())


def text_features(text: bytes) -> np.ndarray:
    """Extract language-agnostic character, length, repetition and layout features."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    rates = [
        byte_freqs[SYMBOLS].sum(),
        byte_freqs[128:].sum(),
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(word_counts) / n_words,
        1 - min(len(set(zip(words, words[1:]))) + 1, n_words) / n_words,
        1 - len(set(lines)) / n_lines,
        1 - sum(map(len, set(lines))) / max(sum(map(len, lines)), 1),
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
        1 / n_words,
    ]
    rates = np.concatenate([rates, BYTE_CLASS_MATRIX @ byte_freqs])
    log_lengths = np.log1p([n_words, len(text) / n_words, n_words / n_lines])
    return np.concatenate(
        [rates, np.sqrt(rates), np.sqrt(byte_freqs[PUNCTUATION]), log_lengths]
    )
