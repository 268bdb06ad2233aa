"""A five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the data directory containing the labels and the benchmark. The first four stages
only filter rows and never modify them. See each stage's underlying operator for how it handles
nulls, ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.llm import tables
from channelhouse.llm.columns import text_or_empty, word_count
from channelhouse.llm.decontamination import drop_contaminated
from channelhouse.llm.exact_dedup import drop_exact_duplicates
from channelhouse.llm.jaccard_join import drop_near_duplicates
from channelhouse.llm.mixing import (
    mix_sources,
    explode_copies,
    assign_round_robin_weights,
)
from channelhouse.llm.queries import SOURCE_WEIGHTS
from channelhouse.llm.toxicity import drop_toxic, fit_toxicity_from_labels
from channelhouse.llm.training import get_training_labels
from channelhouse.sources.scratch import staged_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples."""
    labels = get_training_labels(tables.labels(spark, sf_dir), "toxic")
    return drop_toxic(docs, fit_toxicity_from_labels(docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per ``copy``."""
    docs_with_size = docs.withColumn("size", word_count(text_or_empty()))
    return explode_copies(
        mix_sources(docs_with_size, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged_table(stage(spark, docs, sf_dir))
    return docs
