"""Self-join a corpus on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed first. An LSH forest groups the sets that may be
similar, and the links within each group are then verified exactly against the texts. There are no
false positives, and a true link is missed with probability below ``1 - forest.recall``. Links are
counted in the task that finds them; the pairs themselves are never shuffled.

Words are delimited by ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
single shingle. A null text, or one without words, matches nothing. Each row is a separate document,
even when ids or entire rows are duplicated; null ids sort last.
"""

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.columns import id_sort_key, unwrap_row, wrap_row
from channelhouse.llm.fingerprints import shingle_set
from channelhouse.llm.lsh_forest import LSHForest
from channelhouse.llm.verification import verify_candidate_links
from channelhouse.llm.workers import apply_text_udf
from channelhouse.operators.bloom import DEFAULT_NUM_WORDS, BloomFilter
from channelhouse.operators.graph import connected_components
from channelhouse.operators.joins import lookup, filter_by_keys, prefilter_by_keys
from channelhouse.sources.scratch import staged_table

ROW_KEY_COLUMNS = ["rank", "text_hash"]


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return only ``doc_id, class_id, n_links, class_size`` for every row.

    Two documents are linked if their similarity is at least ``forest.threshold``. ``n_links``
    counts a document's links, including exact duplicates. Each cluster is a connected component of
    the link graph, and its ``class_id`` is its smallest ``doc_id``.
    """
    clusters = _find_duplicate_clusters(docs, shingle_words, forest)
    return clusters.select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
    filter_words: int = DEFAULT_NUM_WORDS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, leaving all columns unchanged.

    Rows without words are always kept, even if duplicated. A Bloom filter of ``filter_words`` words
    lets rows that are definitely kept skip the shuffle; its size affects cost, never the result.
    """
    is_representative = F.struct(ROW_KEY_COLUMNS) == F.col("head").dropFields("doc_id")
    clustered = _find_duplicate_clusters(docs, shingle_words, forest).filter(
        F.col("class_size") > 1
    )
    key_counts = clustered.groupBy(
        *ROW_KEY_COLUMNS, is_representative.alias("is_head")
    ).count()
    duplicate_keys = staged_table(
        key_counts.filter(~F.col("is_head") | (F.col("count") > 1))
    )
    # Staged separately so that Spark skips the extra document scan when this table is empty.
    repeated_representative_keys = staged_table(
        duplicate_keys.filter("is_head").select(ROW_KEY_COLUMNS)
    )

    rows = _with_row_key(docs)
    key_hash = F.xxhash64(*ROW_KEY_COLUMNS)
    candidates, non_candidates = BloomFilter.of_keys(
        duplicate_keys, key_hash, filter_words
    ).split(rows, key_hash)
    false_positives = lookup(candidates, duplicate_keys, ROW_KEY_COLUMNS, "left_anti")
    representatives = filter_by_keys(rows, repeated_representative_keys).dropDuplicates(
        ROW_KEY_COLUMNS
    )
    return unwrap_row(
        non_candidates.unionByName(false_positives).unionByName(representatives)
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return wrap_row(docs, rank=id_sort_key(), text_hash=F.xxhash64("text"))


def _find_duplicate_clusters(
    docs: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    """Return each row's key, ``n_links``, ``class_size`` and cluster representative (``head``)."""
    sketches = _compute_signatures(docs, shingle_words, forest)
    row_key = F.struct(*ROW_KEY_COLUMNS, "doc_id")
    shingle_sets = sketches.filter(F.col("shingles") > 0).groupBy("content", "shingles")
    shingle_sets = staged_table(
        shingle_sets.agg(
            F.min("node").alias("node"),
            F.min(row_key).alias("head"),
            F.count("*").alias("copies"),
        )
    )
    signatures = sketches.select("node", "signature").join(
        shingle_sets, "node", "left_semi"
    )
    groups = forest.candidate_groups(staged_table(signatures)).toDF("node", "group")
    candidates = _join_texts(shingle_sets.join(groups, "node"), docs)
    verified = verify_candidate_links(candidates, shingle_words, forest.threshold)

    link_counts = verified.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(verified.select("node", "anchor").toDF("a", "b"))
    linked = shingle_sets.join(components, "node").join(link_counts, "node")
    cluster_stats = linked.groupBy("component").agg(
        F.min("head").alias("head"), F.sum("copies").alias("size")
    )
    linked = lookup(linked.drop("head"), cluster_stats, ["component"]).drop("component")
    exact_only = shingle_sets.filter(F.col("copies") > 1).join(
        components, "node", "left_anti"
    )
    exact_only = exact_only.withColumns({"partners": F.lit(0), "size": F.col("copies")})
    assignments = linked.unionByName(exact_only).drop("node", "shingles")
    return lookup(sketches, assignments, ["content"], "left").select(
        "doc_id",
        *ROW_KEY_COLUMNS,
        F.coalesce("head", row_key).alias("head"),
        F.coalesce(F.col("copies") - 1 + F.col("partners"), F.lit(0)).alias("n_links"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    """Return each row's key, a unique ``node``, and its shingle set's hash, size and signature."""

    def compute_sketch(text: bytes) -> tuple[bytes, int, bytes]:
        shingles = shingle_set(text, shingle_words)
        return (
            xxhash.xxh3_128_digest(shingles),
            len(shingles),
            forest.signature(shingles),
        )

    sketch_schema = "struct<content binary, shingles bigint, signature binary>"
    rows = _with_row_key(docs).select("row.doc_id", "row.text", *ROW_KEY_COLUMNS)
    rows = rows.withColumn(
        "sketch", apply_text_udf(docs.sparkSession, compute_sketch, sketch_schema)
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return staged_table(rows.select("doc_id", *ROW_KEY_COLUMNS, node_id, "sketch.*"))


def _join_texts(shingle_sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each shingle set to its representative's text, without shuffling the other texts."""
    shingle_sets = shingle_sets.select(
        "group", "node", "copies", "shingles", "head.rank", "head.text_hash"
    )
    texts = prefilter_by_keys(
        _with_row_key(docs), shingle_sets.select(ROW_KEY_COLUMNS)
    ).select(*ROW_KEY_COLUMNS, "row.text")
    return staged_table(
        texts.dropDuplicates(ROW_KEY_COLUMNS)
        .join(shingle_sets, ROW_KEY_COLUMNS)
        .drop(*ROW_KEY_COLUMNS)
    )
