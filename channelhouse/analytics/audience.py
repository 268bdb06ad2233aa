"""Audience analytics: top commenters, retention, audience overlap and channel graphs.

Authors are identified by exact display name. Comments without an author are excluded.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.walltime import month_start
from channelhouse.model import Tables
from channelhouse.operators.graph import connected_components, pagerank
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.operators.overlap import find_overlapping_sets, find_spanning_edges
from channelhouse.reports.links import channel_comments

MIN_SHARED_AUTHORS = 3
MIN_JACCARD = Fraction(1, 10)


def filter_authored_comments(comments: DataFrame) -> DataFrame:
    """Filter out comments with a null or empty author."""
    return comments.filter(F.col("comment_author") != "")


def get_audience_comments(warehouse: Tables) -> DataFrame:
    """Return comments that have an author and join to a channel, with ``channel_id`` added."""
    return filter_authored_comments(channel_comments(warehouse))


def top_commenters_per_channel(warehouse: Tables, top_n: int = 5) -> DataFrame:
    """Return each channel's ``top_n`` authors by comment count."""
    author_stats = (
        get_audience_comments(warehouse)
        .groupBy("channel_id", "comment_author")
        .agg(
            F.count("*").alias("comment_total"),
            F.count_distinct("video_id").alias("video_count"),
            F.max("comment_published_date").alias("last_commented"),
        )
    )
    top_authors = top_n_per_group(
        author_stats, ["channel_id"], [F.desc("comment_total"), "comment_author"], top_n
    )
    return top_authors.select("channel_id", "place", *author_stats.columns[1:])


def commenter_retention(comments: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping authors by the month of their first comment.

    Both window partitions hold one row per month, regardless of author or cohort comment volume.
    """
    month = month_start(F.col("comment_published_date")).alias("month")
    dated_comments = filter_authored_comments(comments).filter(
        F.isnotnull("comment_published_date")
    )
    author_months = dated_comments.select("comment_author", month).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("comment_author"))
    month_offset = F.months_between("month", "cohort_month").cast("int")
    active_counts = (
        author_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset.alias("months_later"))
        .agg(F.count("*").alias("active_authors"))
    )
    # Every author is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_authors") / F.col("cohort_size")
    )


def audience_overlap(
    warehouse: Tables,
    min_shared: int = MIN_SHARED_AUTHORS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Return channel pairs that meet both the shared-author and Jaccard similarity thresholds."""
    pairs = find_overlapping_sets(
        _get_audience_memberships(warehouse), min_shared, min_jaccard
    ).toDF("channel_a", "channel_b", "shared_authors", "audience_a", "audience_b")
    union_size = F.col("audience_a") + F.col("audience_b") - F.col("shared_authors")
    return pairs.withColumn("jaccard", F.col("shared_authors") / union_size)


def audience_communities(
    warehouse: Tables,
    min_shared: int = MIN_SHARED_AUTHORS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Find connected components of the audience overlap graph, labeled by minimum channel ID."""
    components = connected_components(
        find_spanning_edges(
            _get_audience_memberships(warehouse), min_shared, min_jaccard
        )
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    channel_components = lookup(
        components, component_sizes, ["component"]
    ).withColumnRenamed("node", "channel_id")
    return warehouse.channels.join(channel_components, "channel_id", "left").select(
        "channel_id",
        F.coalesce("component", "channel_id").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
    )


def _get_audience_memberships(warehouse: Tables) -> DataFrame:
    memberships = get_audience_comments(warehouse).select(
        "channel_id", "comment_author"
    )
    return memberships.distinct().toDF("set_id", "member")


def count_channel_transitions(comments: DataFrame) -> DataFrame:
    """Count channel changes between an author's consecutive comments.

    Returns an edge list with columns ``source, target, weight``.
    """
    order_cols = ["comment_published_date", "comment_id"]
    dated_comments = comments.filter(F.isnotnull("comment_published_date"))
    dated_comments = dated_comments.select("comment_author", *order_cols, "channel_id")
    lagged = ordered_scan(
        dated_comments, ["comment_author"], order_cols, previous=["channel_id"]
    )
    source = F.col("previous_channel_id")
    target = F.col("channel_id")
    transitions = lagged.filter(source != target).groupBy(
        source.alias("source"), target.alias("target")
    )
    return transitions.agg(F.count("*").alias("weight"))


def channel_influence(warehouse: Tables, iterations: int = 20) -> DataFrame:
    """Score channels by PageRank over the weighted graph of commenter transitions."""
    nodes = warehouse.channels.select(F.col("channel_id").alias("node"))
    ranks = pagerank(
        nodes, count_channel_transitions(get_audience_comments(warehouse)), iterations
    )
    return ranks.toDF("channel_id", "influence")
