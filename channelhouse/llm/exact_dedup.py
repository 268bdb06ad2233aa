"""Exact deduplication with two passes of Bloom filtering. No Python runs on the executors.

The first pass builds a filter of the text hashes that may be duplicated. The second tests each row
against it: duplicate candidates are shuffled and grouped by their SHA-256, while all other rows are
guaranteed to be unique and skip the shuffle.

Texts are equal when they are identical after lowercasing A-Z; null equals empty. Among duplicates,
the row with the largest ``doc_id`` is kept, and null ids have the lowest priority. Exactly one row
is kept even when ids tie or entire rows are duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.columns import ascii_lower, text_or_empty, unwrap_row, wrap_row
from channelhouse.operators.bloom import (
    DEFAULT_NUM_WORDS,
    BloomFilter,
    explode_bit_positions,
)
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import staged_table


def find_exact_duplicates(
    docs: DataFrame, filter_words: int = DEFAULT_NUM_WORDS
) -> DataFrame:
    """Return only ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    The texts are read once; both passes run over their digests.
    """
    row_id = F.monotonically_increasing_id().alias("at")
    digests = staged_table(
        docs.select("doc_id", _text_digest().alias("digest"), row_id)
    )
    candidates, unique_rows = _split_duplicate_candidates(digests, filter_words)
    groups = candidates.groupBy("digest").agg(
        F.max(F.struct("doc_id", "at")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    singletons = unique_rows.withColumns(
        {"keeper": F.struct("doc_id", "at"), "group_size": F.lit(1)}
    )
    annotated = lookup(candidates, groups, ["digest"]).unionByName(singletons)
    return annotated.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.at") == F.col("at")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = DEFAULT_NUM_WORDS
) -> DataFrame:
    """Deduplicate rows by text, leaving all columns unchanged.

    Partial aggregation shuffles one row per group per task, so a frequent text causes no skew.
    """
    rows = wrap_row(
        docs, digest=_text_digest(), order=F.struct("doc_id", F.xxhash64("text"))
    )
    candidates, unique_rows = _split_duplicate_candidates(rows, filter_words)
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("row", "order").alias("row")
    )
    return unwrap_row(deduplicated).union(unwrap_row(unique_rows))


def build_duplicate_filter(
    rows: DataFrame, key_hash: Column, num_words: int = DEFAULT_NUM_WORDS
) -> BloomFilter:
    """Build a ``num_words``-word Bloom filter of all duplicated hashes, with few false positives.

    Rows are first counted in a distributed counting Bloom filter with at least one word per row.
    Cells with a count above one are then folded into the smaller output filter.
    """
    cell_counts = (
        explode_bit_positions(
            rows, key_hash, num_words * (rows.count() // num_words + 1)
        )
        .groupBy("cell")
        .count()
    )
    return BloomFilter.of_cells(cell_counts.filter(F.col("count") > 1), num_words)


def _text_digest() -> Column:
    return F.sha2(ascii_lower(text_or_empty()), 256)


def _split_duplicate_candidates(
    rows: DataFrame, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64("digest")
    return build_duplicate_filter(rows, key_hash, filter_words).split(rows, key_hash)
