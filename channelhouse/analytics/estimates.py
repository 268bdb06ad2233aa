"""Approximate aggregates from fixed-size sketches, avoiding the full shuffle of an exact result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.audience import (
    get_audience_comments,
    filter_authored_comments,
)
from channelhouse.model import Tables
from channelhouse.sources.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.03%.
KLL_SIZE = 8192

VIDEO_METRICS = ("view_count", "like_count", "comment_count", "duration_secs")


def channel_audience(warehouse: Tables) -> DataFrame:
    """Return each channel's exact authored comment count and approximate distinct commenters."""
    approx_commenters = F.hll_sketch_estimate(
        F.hll_sketch_agg("comment_author", HLL_BITS)
    )
    return (
        get_audience_comments(warehouse)
        .groupBy("channel_id")
        .agg(F.count("*").alias("comment_total"), approx_commenters.alias("commenters"))
    )


def rolling_audience(comments: DataFrame, window_days: int = 28) -> DataFrame:
    """Count comments and approximate distinct commenters over the trailing ``window_days``.

    Returns one row per day with comments. Each day's HyperLogLog sketch is built once and merged
    into every window that includes that day.
    """
    daily_sketches = (
        filter_authored_comments(comments)
        .filter(F.isnotnull("comment_published_date"))
        .groupBy(F.col("comment_published_date").cast("date").alias("day"))
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_agg("comment_author", HLL_BITS).alias("authors"),
        )
    )
    rolling_stats = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("comment_day"))
        .agg(
            F.sum("comments").alias("comment_total"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("commenters"),
            F.min("age").alias("least_age"),
        )
    )
    return rolling_stats.filter(F.col("least_age") == 0).drop("least_age")


def video_percentiles(
    videos: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each metric per publication year, without interpolation."""
    dated_videos = videos.filter(F.isnotnull("published_date"))
    metric_values = dated_videos.withColumn(
        "publish_year", F.year("published_date")
    ).unpivot("publish_year", list(VIDEO_METRICS), "metric", "value")
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("value", KLL_SIZE),
        F.lit([pct / 100 for pct in percentiles]),
    )
    return (
        metric_values.filter(F.isnotnull("value"))
        .groupBy("publish_year", "metric")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            "publish_year",
            "metric",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "value_count",
            "estimate",
        )
    )


def heavy_commenters(comments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: authors who wrote at least ``min_share`` of all authored comments.

    A Misra-Gries sketch yields at most 2 / ``min_share`` candidates with no false negatives. A
    second pass counts the candidates exactly and groups all other authors under a null key, so
    neither pass shuffles the full set of authors.
    """
    authors = filter_authored_comments(comments).select("comment_author")
    candidates = authors.freqItems(["comment_author"], min_share / 2).first()[0]
    author = F.col("comment_author")
    counts = authors.groupBy(
        F.when(author.isin(candidates), author).alias("comment_author")
    )
    counts = checkpoint(counts.agg(F.count("*").alias("comment_total")))
    counts_with_total = counts.withColumn(
        "all_comments", counts.select(F.sum("comment_total")).scalar()
    )
    return counts_with_total.filter(
        author.isNotNull()
        & (F.col("comment_total") / F.col("all_comments") >= min_share)
    )
