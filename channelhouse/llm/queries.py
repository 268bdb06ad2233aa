"""Run the corpus operators on the full tables of a data directory, replacing texts with digests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm import tables
from channelhouse.llm.columns import text_or_empty, word_count
from channelhouse.llm.decontamination import find_contamination
from channelhouse.llm.exact_dedup import find_exact_duplicates
from channelhouse.llm.jaccard_join import jaccard_join
from channelhouse.llm.line_dedup import dedup_lines
from channelhouse.llm.mixing import mix_sources, assign_round_robin_weights
from channelhouse.llm.quality import fit_quality, score_quality
from channelhouse.llm.substring_dedup import dedup_substrings
from channelhouse.llm.token_counts import count_tokens
from channelhouse.llm.toxicity import fit_toxicity_from_labels, score_toxicity
from channelhouse.llm.training import is_held_out, get_training_labels
from channelhouse.llm.warc import fetch_records, write_archive
from channelhouse.sources.scratch import new_scratch_path, staged_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, matched on 13-word windows."""
    contamination = find_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    docs = tables.read_documents(spark, data_dir)
    sizes = staged_table(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    mixed = mix_sources(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = F.col("copies") * F.col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout labels."""
    docs = tables.read_documents(spark, data_dir)
    model = fit_quality(
        docs, get_training_labels(tables.labels(spark, data_dir), "quality")
    )
    return _with_holdout_flag(score_quality(docs, model))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 13-word windows that appear in an earlier document."""
    normalised_text = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    return dedup_substrings(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return find_exact_duplicates(tables.read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in an earlier document."""
    return dedup_lines(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = tables.read_documents(spark, data_dir)
    model = fit_toxicity_from_labels(
        docs, get_training_labels(tables.labels(spark, data_dir), "toxic")
    )
    return _with_holdout_flag(score_toxicity(docs, model))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return count_tokens(tables.read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the scratch directory, then fetch each page's record via the index."""
    pages = tables.read_pages(spark, data_dir)
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    return fetch_records(pages, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at Jaccard similarity 0.8 over five-word shingles."""
    return jaccard_join(tables.read_documents(spark, data_dir))


def _with_holdout_flag(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
