"""The ten standard reports and their variants.

Aggregated reports group by channel *name*, so channels that share a name are merged. Names are
compared exactly unless a ``name_collation`` such as ``CI_AI_COLLATION`` is given, in which case
each group is labeled with its minimum name. Sorts break ties by video id, so they are
deterministic.

Videos are pre-aggregated per playlist before any join, so joins process one row per playlist and
channels with many videos do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import exact_mean, decimal_sum
from channelhouse.functions.walltime import in_year
from channelhouse.model import Tables
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.reports.links import channel_videos, playlist_channels, with_channel
from channelhouse.sources.scratch import checkpoint

# Case- and accent-insensitive collation, a common default in SQL databases.
CI_AI_COLLATION = "UNICODE_CI_AI"

DEFAULT_YEAR = 2022
TOP_VIDEOS_LIMIT = 10


def videos_with_channels(warehouse: Tables) -> DataFrame:
    """Return every video with its channel name."""
    return channel_videos(warehouse).select("video_name", "channel_name")


def video_count_per_channel(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Return the video count per channel name, omitting names with no videos."""
    return aggregate_by_channel_name(warehouse, name_collation).select(
        "channel_name", "video_count"
    )


def channels_ranked_by_videos(warehouse: Tables) -> DataFrame:
    """Rank channel names by video count, descending. Ties share a rank and leave a gap."""
    counts = checkpoint(video_count_per_channel(warehouse))
    histogram = counts.groupBy("video_count").agg(F.count("*").alias("names"))
    histogram = histogram.withColumn("most_first", -F.col("video_count"))
    ranks = ordered_scan(histogram, [], ["most_first"], running=["names"]).select(
        "video_count", (F.col("running_names") - F.col("names") + 1).alias("video_rank")
    )
    return lookup(counts, ranks, ["video_count"]).orderBy(
        F.desc("video_count"), F.asc_nulls_last("channel_name")
    )


def top_viewed_videos(warehouse: Tables, count: int = TOP_VIDEOS_LIMIT) -> DataFrame:
    """Return the top ``count`` videos by view count, descending."""
    top_videos = _sort_by_metric_desc(warehouse.videos, "view_count").limit(count)
    return top_videos.select("video_name", "view_count")


def top_viewed_videos_with_channel(
    warehouse: Tables, count: int = TOP_VIDEOS_LIMIT
) -> DataFrame:
    """Return the most viewed videos with their position and channel name (null if unmatched).

    The window and both broadcasts hold at most ``count`` rows.
    """
    videos = warehouse.videos.select(
        "video_id", "video_name", "view_count", "playlist_id"
    )
    top_videos = _sort_by_metric_desc(videos, "view_count").limit(count)
    row_number = F.row_number().over(Window.orderBy(F.desc("view_count"), "video_id"))
    top_videos = checkpoint(top_videos.withColumn("place", row_number))
    names = playlist_channels(warehouse).join(
        F.broadcast(top_videos), "playlist_id", "left_semi"
    )
    return (
        top_videos.join(F.broadcast(names), "playlist_id", "left")
        .select("place", "video_id", "video_name", "view_count", "channel_name")
        .orderBy("place")
    )


def comments_per_video(warehouse: Tables) -> DataFrame:
    """Return all videos sorted by the platform-reported comment count, descending."""
    return _sort_by_metric_desc(warehouse.videos, "comment_count").select(
        "video_name", "comment_count"
    )


def most_liked_per_channel(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Return the most liked videos per channel name, including ties, by likes descending."""
    return most_liked_videos(warehouse, name_collation).drop("video_id")


def most_liked_videos(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Return the same rows as ``most_liked_per_channel``, including ``video_id``."""
    top_videos = top_videos_per_channel(
        warehouse, "like_count", ["video_id", "video_name"], name_collation
    )
    return _sort_by_metric_desc(top_videos, "like_count")


def likes_dislikes_per_video(warehouse: Tables) -> DataFrame:
    """Return like and dislike counts for all videos, sorted by likes descending."""
    sorted_videos = _sort_by_metric_desc(warehouse.videos, "like_count")
    return sorted_videos.select("video_name", "like_count", "dislike_count")


def views_per_channel(warehouse: Tables) -> DataFrame:
    """Return platform-reported total views per channel, without merging same-name channels."""
    return warehouse.channels.select("channel_name", "channel_views")


def published_in_year(warehouse: Tables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the videos published in ``year``, with their channel names."""
    videos = warehouse.videos.filter(in_year(F.col("published_date"), year))
    return with_channel(videos, warehouse).select("channel_name", "video_name")


def channels_published_in_year(
    warehouse: Tables, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the distinct names of channels that published a video in ``year``."""
    videos = warehouse.videos.filter(in_year(F.col("published_date"), year))
    active_channels = with_channel(videos.select("playlist_id").distinct(), warehouse)
    return active_channels.select("channel_name").distinct()


def avg_duration_per_channel(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Return the mean video duration per channel name, in seconds to four decimal places."""
    return aggregate_by_channel_name(warehouse, name_collation).select(
        "channel_name", "avg_duration_secs"
    )


def most_commented_per_channel(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Return the most commented videos per channel name, including ties."""
    return top_videos_per_channel(
        warehouse, "comment_count", ["video_name"], name_collation
    )


def aggregate_by_channel_name(
    warehouse: Tables, name_collation: str | None = None
) -> DataFrame:
    """Aggregate all report metrics by channel name. Spark prunes any that are not selected."""
    playlist_stats = warehouse.videos.groupBy("playlist_id").agg(
        F.count("*").alias("videos"),
        F.max("like_count").alias("likes"),
        F.max("comment_count").alias("comments"),
        decimal_sum(F.col("duration_secs")).alias("duration"),
        F.count("duration_secs").alias("timed_videos"),
    )
    named_stats = _with_canonical_name(
        with_channel(playlist_stats, warehouse), name_collation
    )
    return named_stats.groupBy("channel_name").agg(
        F.count_distinct("channel_id").alias("channel_count"),
        F.sum("videos").alias("video_count"),
        F.max("likes").alias("max_likes"),
        F.max("comments").alias("max_comments"),
        exact_mean(F.sum("duration"), F.sum("timed_videos")).alias("avg_duration_secs"),
    )


def top_videos_per_channel(
    warehouse: Tables,
    metric: str,
    output_cols: list[str],
    name_collation: str | None = None,
) -> DataFrame:
    """Return the videos with the highest ``metric`` per channel name, including ``output_cols``.

    Null channel names are excluded. Each task first filters to its top videos per playlist, which
    reduces the shuffle and keeps ties distributed. The maximum per name is then joined back,
    because a window would send all ties for a name to one task. The maximum is taken over whole
    rows so that both sides of the join reuse the same scan and shuffle.
    """
    videos = warehouse.videos.filter(F.isnotnull(metric) & F.isnotnull("playlist_id"))
    videos = videos.select(
        "playlist_id", *output_cols, metric, F.spark_partition_id().alias("task")
    )
    local_rank = F.rank().over(
        Window.partitionBy("playlist_id", "task").orderBy(F.desc(metric))
    )
    candidates = with_channel(
        videos.withColumn("place", local_rank).filter("place = 1"), warehouse
    )
    name_key = (
        F.collate("channel_name", name_collation)
        if name_collation
        else F.col("channel_name")
    )
    candidates = candidates.filter(F.isnotnull("channel_name")).withColumn(
        "name_key", name_key
    )
    max_metric = F.max(F.struct(metric, *output_cols))[metric]
    max_per_name = candidates.groupBy("name_key").agg(max_metric.alias(metric))
    return lookup(candidates, max_per_name, ["name_key", metric]).select(
        "channel_name", *output_cols, metric
    )


def _with_canonical_name(df: DataFrame, name_collation: str | None) -> DataFrame:
    """Replace each ``channel_name`` with the minimum name that equals it under the collation."""
    if name_collation is None:
        return df
    keyed_df = df.withColumn("name_key", F.collate("channel_name", name_collation))
    canonical_names = keyed_df.groupBy("name_key").agg(
        F.min("channel_name").alias("channel_name")
    )
    return lookup(keyed_df.drop("channel_name"), canonical_names, ["name_key"]).drop(
        "name_key"
    )


def _sort_by_metric_desc(videos: DataFrame, metric: str) -> DataFrame:
    return videos.orderBy(F.desc_nulls_last(metric), "video_id")
