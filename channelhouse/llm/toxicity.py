"""Score documents for toxicity with non-negative positive-unlabelled (PU) learning.

Moderators confirm toxic texts but rarely label non-toxic ones, so the model is trained only on
positive and unlabelled examples (Kiryo et al., 2017). The risk on the negative class is estimated
as the risk on the unlabelled examples minus the class prior times the risk on the positives. This
estimate only becomes negative through overfitting, in which case training takes a corrective step.

The model is linear in hashed word and *stem* features, where a stem is a word prefix shared by
the word's inflected forms.

The whole corpus serves as the unlabelled set and is randomly split into *shards* of bounded size.
Each shard is fitted in a single task together with the positive examples, and the resulting model
parameters are averaged (Zinkevich et al., 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm import training
from channelhouse.llm.columns import text_or_empty, unwrap_row, wrap_row
from channelhouse.llm.fingerprints import mix_bits, hash_words
from channelhouse.llm.words import tokenize_words
from channelhouse.llm.workers import map_batches, apply_text_udf, ship_package
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.scratch import staged_table

FEATURE_BITS = 22
SHORTEST_STEM, LONGEST_STEM = 3, 12
POSITION_HASH_MULTIPLIERS = mix_bits(np.arange(1, LONGEST_STEM + 1, dtype=np.uint64))
# Counts are divided by sqrt(word count + LENGTH_SMOOTHING) so that no single word dominates.
LENGTH_SMOOTHING = 100
DEFAULT_BIAS = -5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with ``weights`` for a set of hashed ``features`` and a ``bias`` term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _weight_of(self) -> np.ndarray:
        lookup_table = np.zeros(2**FEATURE_BITS, np.float32)
        lookup_table[self.features] = self.weights
        return lookup_table

    def log_odds(self, text: bytes) -> float:
        """Return the log-odds that the text is toxic; positive values indicate toxicity."""
        features, scale = hashed_features(text)
        return self.bias + scale * float(self._weight_of[features].sum(dtype=float))


@dataclass(frozen=True)
class Vocabulary:
    """Hashed ``features`` selected for training. A feature's position is its column index."""

    features: np.ndarray

    @cached_property
    def _column_of(self) -> np.ndarray:
        lookup_table = np.full(2**FEATURE_BITS, -1, np.int32)
        lookup_table[self.features] = np.arange(len(self.features))
        return lookup_table

    def sparse_row(self, text: bytes) -> tuple[list[int], list[float]]:
        """Return the column indices and values of the text's sparse feature vector."""
        features, scale = hashed_features(text)
        columns = self._column_of[features]
        columns, counts = np.unique(columns[columns >= 0], return_counts=True)
        return columns.tolist(), (counts * scale).tolist()


@dataclass(frozen=True)
class Examples:
    """Training examples as a sparse matrix in coordinate format (``rows, columns, values``).

    Each row is either ``confirmed`` (positive) or unlabelled, and represents ``counts`` texts.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    confirmed: np.ndarray
    counts: np.ndarray | int = 1

    @classmethod
    def of(cls, confirmed: pa.Table, unlabelled: pa.Table) -> "Examples":
        """Concatenate two ``_build_sparse_features`` tables in a deterministic row order."""
        sorted_tables = [part.sort_by("order") for part in (confirmed, unlabelled)]
        table = pa.concat_tables(sorted_tables, promote_options="permissive")
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        return cls(
            columns.value_parent_indices().to_numpy(),
            columns.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy().astype(float),
            np.arange(len(table)) < len(confirmed),
            table["count"].to_numpy(),
        )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4_000,
    shard_rows: int = 16_000,
    min_lift: float = 4.0,
    min_surprise: float = 3.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``confirmed`` toxic ``doc_id`` values, treating all ``docs`` as unlabelled.

    ``prior`` is the fraction of all texts that are toxic. Training uses a sample of at most
    ``max_confirmed`` confirmed documents and every row of ``docs``, in shards of about
    ``shard_rows`` rows. A feature is selected if it is at least ``min_lift`` times as frequent in
    toxic as in non-toxic texts, and ``min_surprise`` standard errors above chance in an average
    shard. The corpus is scanned to compute counts and sparse features; its text is not shuffled.

    Null and duplicate confirmed ids are ignored, as are ids with no matching document. With no
    confirmed examples or no text, the model flags nothing as toxic. Training is deterministic.
    """
    ids = training.bounded_sample(
        confirmed.select("doc_id").dropna(), max_confirmed, seed
    )
    toxic = training.join_document_text(staged_table(ids), docs).groupBy("doc_id")
    toxic = staged_table(toxic.agg(F.max(text_or_empty()).alias("text")))
    if not (n_toxic := toxic.count()):
        return ToxicityModel(np.empty(0, int), np.empty(0), DEFAULT_BIAS)

    n_docs = docs.count()
    n_shards = math.ceil(n_docs / shard_rows)
    selector = _FeatureSelector(
        n_toxic / (n_toxic + n_docs / n_shards), prior, min_lift, min_surprise
    )
    toxic_freq = _holders(toxic, np.ones(2**FEATURE_BITS, bool))
    is_candidate = toxic_freq >= selector.fewest_hits
    unlabelled_freq = _holders(docs, is_candidate)[is_candidate] / n_shards
    vocabulary = Vocabulary(
        np.flatnonzero(is_candidate)[
            selector.passes(toxic_freq[is_candidate], unlabelled_freq)
        ]
    )

    shard_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(n_shards))
    positives = _build_sparse_features(
        toxic, vocabulary, F.lit(0).cast("bigint")
    ).toArrow()
    unlabelled = _build_sparse_features(docs, vocabulary, shard_id)
    *weights, bias = _fit_and_average_shards(
        positives, unlabelled, len(vocabulary.features), prior
    )
    return ToxicityModel(vocabulary.features, np.array(weights), bias)


def fit_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame, **options
) -> ToxicityModel:
    """Run ``fit_toxicity`` on ``doc_id, label`` rows, using the positive rate as the prior."""
    labels = staged_table(training.clean_labels(labels))
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    return fit_toxicity(docs, labels.filter(F.col("label") == 1), prior, **options)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 when ``score >= cutoff``.

    Each row is scored on its text alone, so ids may be null or duplicated. Null or empty text gets
    the same score as text with none of the model's features. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    log_odds = apply_text_udf(
        docs.sparkSession, lambda text: model_bc.value.log_odds(text), "double"
    )
    scored = docs.withColumn("score", training.sigmoid_column(log_odds))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Return the rows that score below ``cutoff``, with all columns unchanged."""
    scored = score_toxicity(wrap_row(docs, text=F.col("text")), model, cutoff)
    return unwrap_row(scored.filter(F.col("predicted") == 0))


def hashed_features(text: bytes) -> tuple[np.ndarray, float]:
    """Return a hashed feature index per occurrence, and the text's length normalization factor."""
    words = tokenize_words(text)
    word_bytes = (
        np.array(words, f"S{LONGEST_STEM + 1}")
        .view(np.uint8)
        .reshape(-1, LONGEST_STEM + 1)
    )
    prefix_hashes = np.cumsum(word_bytes[:, :-1] * POSITION_HASH_MULTIPLIERS, axis=1)[
        :, SHORTEST_STEM - 1 :
    ]
    stem_hashes = prefix_hashes[word_bytes[:, SHORTEST_STEM:] > 0]
    hashes = np.concatenate([hash_words(words), mix_bits(stem_hashes)])
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return features, (len(words) + LENGTH_SMOOTHING) ** -0.5


def minimise_pu_risk(
    examples: Examples,
    n_features: int,
    prior: float,
    steps: int = 400,
    ridge: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam, minimising the non-negative PU risk under sigmoid loss."""
    is_positive = examples.confirmed
    if is_positive.all() or not is_positive.any():
        return np.zeros(n_features), DEFAULT_BIAS
    pos_counts = examples.counts * is_positive
    unlabelled_counts = examples.counts * ~is_positive
    pos_weights = prior * pos_counts / pos_counts.sum()
    neg_weights = unlabelled_counts / unlabelled_counts.sum() - pos_weights
    weight_decay = ridge / (pos_counts + unlabelled_counts).sum()
    params, moment1, moment2 = np.zeros((3, n_features + 1))
    for step in range(1, steps + 1):
        terms = examples.values * params[examples.columns]
        probs = training.sigmoid(
            np.bincount(examples.rows, terms, len(is_positive)) + params[-1]
        )
        row_grad = (
            neg_weights - pos_weights if neg_weights @ probs >= 0 else -neg_weights
        )
        row_grad = row_grad * probs * (1 - probs)
        grad = np.bincount(
            examples.columns, examples.values * row_grad[examples.rows], n_features
        )
        grad = np.append(grad + weight_decay * params[:-1], row_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            0.1
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class _FeatureSelector:
    """Select features that indicate toxicity. ``share`` is the confirmed fraction of a fit's texts."""

    share: float
    prior: float
    min_lift: float
    min_surprise: float

    @property
    def fewest_hits(self) -> float:
        """Minimum number of confirmed texts a feature must occur in if it occurs in no others."""
        return max(1, self.min_surprise**2 / (-2 * math.log(self.share)))

    def passes(self, toxic_freq: np.ndarray, unlabelled_freq: np.ndarray) -> np.ndarray:
        """Return a mask of features whose document frequencies pass a G-test and a lift threshold.

        The lift is corrected for the class prior.
        """

        def deviance(observed: np.ndarray, expected_share: float) -> np.ndarray:
            ratio = observed / ((toxic_freq + unlabelled_freq) * expected_share)
            return 2 * observed * np.log(np.where(observed > 0, ratio, 1))

        g_statistic = deviance(toxic_freq, self.share) + deviance(
            unlabelled_freq, 1 - self.share
        )
        # Occurrence rates in confirmed and unlabelled texts, up to a common factor.
        toxic_rate = toxic_freq * (1 - self.share)
        base_rate = unlabelled_freq * self.share
        has_min_lift = (1 - self.prior) * toxic_rate >= self.min_lift * (
            base_rate - self.prior * toxic_rate
        )
        return (
            (toxic_rate > base_rate)
            & has_min_lift
            & (g_statistic >= self.min_surprise**2)
        )


def _holders(docs: DataFrame, feature_mask: np.ndarray) -> np.ndarray:
    """Return the document frequency of all ``2**FEATURE_BITS`` features; 0 outside the mask."""
    mask_bc = docs.sparkSession.sparkContext.broadcast(feature_mask)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(2**FEATURE_BITS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                doc_freq[hashed_features(text.as_py())[0]] += 1
        seen = np.flatnonzero(mask_bc.value & (doc_freq > 0))
        yield pa.record_batch({"feature": seen, "holders": doc_freq[seen]})

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    counts = map_batches(texts, count_partition, "feature bigint, holders int").groupBy(
        "feature"
    )
    counts = counts.agg(F.sum("holders").alias("holders")).toArrow()
    return np.bincount(
        counts["feature"].to_numpy(), counts["holders"].to_numpy(), len(feature_mask)
    )


def _build_sparse_features(
    docs: DataFrame, vocabulary: Vocabulary, shard_id: Column
) -> DataFrame:
    """Return ``shard, columns, values, count, order``, counting duplicates before the shuffle."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sparse_type = "struct<columns array<int>, values array<float>>"
    sparse = apply_text_udf(
        docs.sparkSession, lambda text: vocab_bc.value.sparse_row(text), sparse_type
    )
    df = docs.select(shard_id.alias("shard"), sparse.alias("sparse")).select(
        "shard", "sparse.*"
    )
    return (
        df.groupBy(df.columns)
        .count()
        .withColumn("order", F.xxhash64("columns", "values"))
    )


def _fit_and_average_shards(
    positives: pa.Table, unlabelled: DataFrame, n_features: int, prior: float
) -> list[float]:
    """Fit one model per shard and return the averaged weights followed by the averaged bias."""
    spark = unlabelled.sparkSession
    ship_package(spark)
    positives_bc = spark.sparkContext.broadcast(positives)

    def fit_shard(shard: pa.Table) -> pa.Table:
        params = np.append(
            *minimise_pu_risk(Examples.of(positives_bc.value, shard), n_features, prior)
        )
        return pa.table({"place": np.arange(n_features + 1), "value": params})

    shards = unlabelled.repartition(get_shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    shard_params = shards.applyInArrow(fit_shard, "place bigint, value double")
    # Average as decimals so that the result does not depend on summation order.
    mean = F.avg(F.col("value").cast("decimal(18,12)")).cast("double").alias("value")
    return (
        shard_params.groupBy("place")
        .agg(mean)
        .toArrow()
        .sort_by("place")["value"]
        .to_pylist()
    )
