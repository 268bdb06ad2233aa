"""Run the standard reports on the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.reports import standard
from channelhouse.sources.tables import read_warehouse_tables


def videos_with_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video with its channel name."""
    return standard.videos_with_channels(read_warehouse_tables(spark, data_dir))


def video_count_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per channel name."""
    return standard.video_count_per_channel(read_warehouse_tables(spark, data_dir))


def top_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by view count."""
    return standard.top_viewed_videos(read_warehouse_tables(spark, data_dir))


def comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all videos sorted by comment count, descending."""
    return standard.comments_per_video(read_warehouse_tables(spark, data_dir))


def most_liked_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos with the highest like count per channel name, including ties."""
    return standard.most_liked_per_channel(read_warehouse_tables(spark, data_dir))


def likes_dislikes_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like and dislike counts for all videos, sorted by like count, descending."""
    return standard.likes_dislikes_per_video(read_warehouse_tables(spark, data_dir))


def views_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's total view count as reported by the platform."""
    return standard.views_per_channel(read_warehouse_tables(spark, data_dir))


def published_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos published in 2022 with their channel names."""
    return standard.published_in_year(read_warehouse_tables(spark, data_dir))


def avg_duration_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average video duration per channel name."""
    return standard.avg_duration_per_channel(read_warehouse_tables(spark, data_dir))


def most_commented_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos with the highest comment count per channel name, including ties."""
    return standard.most_commented_per_channel(read_warehouse_tables(spark, data_dir))


def channels_ranked_by_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channel names by video count."""
    return standard.channels_ranked_by_videos(read_warehouse_tables(spark, data_dir))


def top_viewed_videos_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by view count with their channel names."""
    return standard.top_viewed_videos_with_channel(
        read_warehouse_tables(spark, data_dir)
    )


def channels_published_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of channels that published a video in 2022."""
    return standard.channels_published_in_year(read_warehouse_tables(spark, data_dir))


def reports_per_folded_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report metrics by channel name, using a case- and accent-insensitive collation."""
    return standard.aggregate_by_channel_name(
        read_warehouse_tables(spark, data_dir), standard.CI_AI_COLLATION
    )
