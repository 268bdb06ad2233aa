"""Query entry points that run each analysis on the lake or warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.analytics import (
    audience,
    channels,
    comments,
    estimates,
    freshness,
    growth,
    suspicion,
    tags,
    videos,
)
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, audience and engagement metrics for each channel."""
    return channels.channel_scorecard(read_warehouse_tables(spark, data_dir))


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three most viewed videos."""
    return channels.top_videos_per_channel(read_warehouse_tables(spark, data_dir))


def publishing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up publishing metrics by channel, year and month, with subtotals."""
    return channels.publishing_rollup(read_warehouse_tables(spark, data_dir))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload gaps and the longest weekly streak for each channel."""
    return channels.upload_cadence(read_warehouse_tables(spark, data_dir))


def channel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top five title words by TF-IDF."""
    return channels.channel_keywords(read_warehouse_tables(spark, data_dir))


def duration_band_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and likes by video duration band and caption status."""
    return videos.duration_band_engagement(
        read_warehouse_tables(spark, data_dir).videos
    )


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video performance by weekday and hour of publication."""
    return videos.publish_slot_performance(read_warehouse_tables(spark, data_dir))


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that reach ten times their channel's median views."""
    return videos.breakout_videos(read_warehouse_tables(spark, data_dir))


def weekly_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled weekly subscriber time series for each channel."""
    return growth.weekly_subscribers(read_lake_tables(spark, data_dir).channels)


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's change in views and likes between harvests."""
    return growth.video_view_growth(read_lake_tables(spark, data_dir).videos)


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten fastest growing videos."""
    return growth.trending_videos(read_lake_tables(spark, data_dir).videos)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect videos added to or dropped from a channel's list between batches."""
    return growth.catalog_changes(read_lake_tables(spark, data_dir).videos)


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach and like metrics for each tag."""
    return tags.tag_performance(read_lake_tables(spark, data_dir).videos)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least three videos."""
    return tags.tag_pairs(read_lake_tables(spark, data_dir).videos)


def approx_related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related videos for each video by tag similarity."""
    return tags.related_videos(read_lake_tables(spark, data_dir).videos)


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and reported comment counts for each video."""
    return comments.comment_coverage(read_warehouse_tables(spark, data_dir))


def comment_delay_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from publication to comment for each video."""
    return comments.comment_delay_per_video(read_warehouse_tables(spark, data_dir))


def peak_comment_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most comments for each video."""
    return comments.peak_comment_hour(read_warehouse_tables(spark, data_dir).comments)


def pasted_comment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages posted on three or more channels."""
    return comments.pasted_comment_campaigns(read_warehouse_tables(spark, data_dir))


def top_commenters_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top five authors by comment count."""
    return audience.top_commenters_per_channel(read_warehouse_tables(spark, data_dir))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commenter retention by monthly first-comment cohort."""
    return audience.commenter_retention(read_warehouse_tables(spark, data_dir).comments)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel pairs with many commenters in common."""
    return audience.audience_overlap(read_warehouse_tables(spark, data_dir))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each channel to a community based on audience overlap."""
    return audience.audience_communities(read_warehouse_tables(spark, data_dir))


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank in the commenter transition graph."""
    return audience.channel_influence(read_warehouse_tables(spark, data_dir))


def approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters per channel."""
    return estimates.channel_audience(read_warehouse_tables(spark, data_dir))


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters over a trailing 28-day window."""
    return estimates.rolling_audience(read_warehouse_tables(spark, data_dir).comments)


def approx_video_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of video metrics per year."""
    return estimates.video_percentiles(read_warehouse_tables(spark, data_dir).videos)


def approx_heavy_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors, often bots, who wrote at least 0.2% of authored comments."""
    return estimates.heavy_commenters(read_warehouse_tables(spark, data_dir).comments)


def suspicious_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose metrics or comments look purchased or automated, with reasons."""
    return suspicion.suspicious_engagement(read_lake_tables(spark, data_dir))


def harvest_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by refresh priority, with the cumulative cost in API calls."""
    return freshness.harvest_priorities(read_lake_tables(spark, data_dir))
