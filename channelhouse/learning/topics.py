"""Extract topics from comments and compute each channel's topic distribution.

Individual comments are too short for topic modelling, so each channel's comments form one document.
Documents are clustered by the cosine distance between their TF-IDF vectors, and a topic is defined
by the words that distinguish its cluster from the others. Term frequencies are log-scaled so that a
copy-pasted message or a viral video cannot dominate a topic.

The vocabulary is not capped. Clustering uses feature hashing to get fixed-length vectors, while the
word-topic weights stay in a DataFrame.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelhouse.functions.text import words
from channelhouse.model import Tables
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.reports.links import channel_comments
from channelhouse.sources.scratch import new_scratch_path, staged_table

NUM_HASH_FEATURES = 2**14
# Clusters whose centroids have at least this cosine similarity are merged into one topic.
TOPIC_MERGE_SIMILARITY = 0.5
# A document with this many distinct words gets half the clustering weight of a very long one.
HALF_WEIGHT_WORDS = 100


def comment_topics(
    warehouse: Tables, topics: int = 30, num_top_words: int = 8
) -> DataFrame:
    """Find at most ``topics`` topics and return one row per channel and topic present in it.

    ``topic`` is numbered from 0 in descending order of size, and ``topic_words`` lists its most
    distinctive words. ``share`` is the topic's weighted fraction of the channel's topic words, and
    ``modelled_words`` counts their occurrences. Channels with no topic words are omitted.
    """
    word_weights = _compute_word_weights(warehouse)
    documents = _build_channel_vectors(word_weights)
    word_shares = staged_table(
        _compute_word_topic_shares(word_weights, *_cluster_topics(documents, topics))
    )

    top_words = top_n_per_group(
        word_shares, ["topic"], [F.desc("distinctive"), "word"], num_top_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = top_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("topic_words")
    )
    topic_weights = (
        lookup(word_weights, word_shares, ["word"])
        .groupBy("channel_id", "topic")
        .agg(
            F.sum(F.col("damped") * F.col("part")).alias("weight"),
            F.sum(F.when(F.col("is_first_part"), F.col("uses"))).alias("words"),
        )
    )
    channel_window = Window.partitionBy("channel_id")
    return lookup(topic_weights, labels, ["topic"]).select(
        "channel_id",
        "topic",
        "topic_words",
        (F.col("weight") / F.sum("weight").over(channel_window)).alias("share"),
        F.sum("words").over(channel_window).alias("modelled_words"),
    )


def _compute_word_weights(warehouse: Tables) -> DataFrame:
    """Return TF-IDF weights as ``channel_id, word, uses, idf, damped, tfidf``.

    A word that appears in only one channel says nothing about similarity, so its weight is 0.
    """
    tokens = channel_comments(warehouse).select(
        "channel_id", F.explode(words(F.col("comment_text"))).alias("word")
    )
    word_counts = staged_table(
        tokens.groupBy("channel_id", "word").agg(F.count("*").alias("uses"))
    )
    channel_count = word_counts.select("channel_id").distinct().count()
    doc_freq = F.count("*")
    idf = (1 - 1 / doc_freq) * F.log((channel_count + 1) / doc_freq)
    with_idf = lookup(
        word_counts, word_counts.groupBy("word").agg(idf.alias("idf")), ["word"]
    )
    log_tf = 1 + F.log2("uses")
    return staged_table(
        with_idf.withColumns({"damped": log_tf, "tfidf": log_tf * F.col("idf")})
    )


def _build_channel_vectors(word_weights: DataFrame) -> DataFrame:
    """Return each channel's sample weight (``pull``), L2 norm (``length``) and hashed ``features``.

    No built-in function creates a sparse vector, so its fields are written to Parquet as a struct
    and read back as a ``VectorUDT``.
    """
    word_hash = F.xxhash64("word")
    signed_sum = F.sum(F.when(word_hash < 0, -1).otherwise(1) * F.col("tfidf")).alias(
        "value"
    )
    index = F.pmod(word_hash, F.lit(NUM_HASH_FEATURES)).cast("int").alias("index")
    entries = (
        word_weights.groupBy("channel_id", index)
        .agg(signed_sum)
        .filter(F.abs("value") > 1e-9)
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("index", "value")))
    sparse_vector = F.struct(
        F.lit(0),
        F.lit(NUM_HASH_FEATURES),
        sorted_entries["index"],
        sorted_entries["value"],
    )
    vector_ddl = (
        "struct<type tinyint, size int, indices array<int>, values array<double>>"
    )
    scratch_path = new_scratch_path(word_weights.sparkSession, "documents")
    entries.groupBy("channel_id").agg(
        (F.count("*") / (F.count("*") + HALF_WEIGHT_WORDS)).alias("pull"),
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length"),
        sparse_vector.cast(vector_ddl).alias("features"),
    ).write.parquet(scratch_path)
    schema = StructType.fromDDL("channel_id string, pull double, length double")
    return word_weights.sparkSession.read.schema(
        schema.add("features", VectorUDT())
    ).parquet(scratch_path)


def _cluster_topics(documents: DataFrame, max_topics: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``topic`` assigned by k-means, and the number of topics.

    Over-clustering and then merging keeps k-means from combining distinct topics, and lets the
    data determine the number of topics.
    """
    if documents.isEmpty():
        return documents.drop("features").withColumn("topic", F.lit(0)), 1
    kmeans = KMeans(
        k=3 * max_topics, distanceMeasure="cosine", maxIter=10, seed=0, solver="row"
    )
    model = kmeans.setWeightCol("pull").fit(documents)
    clustered = staged_table(model.transform(documents).drop("features"))
    centroids = np.array(model.clusterCenters())
    sizes = np.zeros(len(centroids))
    for cluster, size in clustered.groupBy("prediction").sum("pull").collect():
        sizes[cluster] = size
    cluster_to_topic = _merge_clusters(centroids, sizes, max_topics)
    return (
        clustered.withColumn("topic", F.get(F.lit(cluster_to_topic), "prediction")),
        max(cluster_to_topic) + 1,
    )


def _merge_clusters(
    centroids: np.ndarray, sizes: np.ndarray, max_topics: int
) -> list[int]:
    """Merge similar clusters into at most ``max_topics`` topics and return each cluster's topic.

    When a merge is needed only to meet ``max_topics``, the lowest-cost pair is chosen (Ward's
    criterion), so small clusters join their nearest neighbour before two large ones are merged.
    """
    groups = [[cluster] for cluster in np.flatnonzero(sizes)]
    cluster_to_topic, (centroids, sizes) = [0] * len(sizes), (
        centroids[sizes > 0],
        sizes[sizes > 0],
    )
    while len(groups) > 1:
        similarities = centroids @ centroids.T
        np.fill_diagonal(similarities, -np.inf)
        if similarities.max() >= TOPIC_MERGE_SIMILARITY:
            merge_costs = -similarities
        elif len(groups) > max_topics:
            merge_costs = (
                (1 - similarities) * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
            )
        else:
            break
        target, source = sorted(
            np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        )
        weighted_sum = (
            sizes[target] * centroids[target] + sizes[source] * centroids[source]
        )
        centroids[target], sizes[target] = (
            weighted_sum / np.linalg.norm(weighted_sum),
            sizes[target] + sizes[source],
        )
        centroids, sizes = np.delete(centroids, source, axis=0), np.delete(
            sizes, source
        )
        groups[target] += groups.pop(source)
    for topic, group_index in enumerate(np.argsort(-sizes, kind="stable")):
        for cluster in groups[group_index]:
            cluster_to_topic[cluster] = topic
    return cluster_to_topic


def _compute_word_topic_shares(
    word_weights: DataFrame, documents: DataFrame, topics: int
) -> DataFrame:
    """Return ``word, topic, distinctive, part, is_first_part`` for each topic's distinctive words.

    A word is distinctive if its weight in the topic exceeds twice its median weight across topics.
    Each word has at most one row per topic, so the window partitions are small.
    """
    topic_sizes = documents.groupBy("topic").agg(F.sum("pull").alias("size"))
    weight_sums = (
        lookup(word_weights.filter(F.col("tfidf") > 0), documents, ["channel_id"])
        .groupBy("word", "topic")
        .agg(F.sum(F.col("pull") * F.col("tfidf") / F.col("length")).alias("summed"))
    )
    weight = F.col("summed") / F.col("size")
    word_window = Window.partitionBy("word")
    sorted_weights = F.sort_array(F.collect_list(weight).over(word_window), asc=False)
    median = F.coalesce(F.get(sorted_weights, max(topics // 2, 1)), F.lit(0.0))
    word_shares = lookup(weight_sums, topic_sizes, ["topic"]).select(
        "word",
        "topic",
        (weight - 2 * median).alias("distinctive"),
        ((weight - 2 * median) / F.sum(weight).over(word_window)).alias("part"),
    )
    word_shares = word_shares.filter(F.col("distinctive") > 0)
    return word_shares.withColumn(
        "is_first_part", F.col("topic") == F.min("topic").over(word_window)
    )
