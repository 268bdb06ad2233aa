"""Video performance by duration, caption status and publish time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import safe_divide, decimal_sum
from channelhouse.model import Tables
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import median_per_group
from channelhouse.reports.links import channel_videos, playlist_channels, with_channel

# Inclusive lower bound of each duration band, in seconds.
DURATION_BANDS = {
    "under_1m": 1,
    "under_4m": 60,
    "under_20m": 240,
    "under_1h": 1200,
    "long": 3600,
}


def duration_band(seconds: Column) -> Column:
    """Map a duration to its band. Live streams report 0 seconds, which maps to ``unknown``."""
    bands = [
        F.when(seconds >= min_secs, name)
        for name, min_secs in reversed(DURATION_BANDS.items())
    ]
    return F.coalesce(*bands, F.lit("unknown"))


def duration_band_engagement(videos: DataFrame) -> DataFrame:
    """Compute median views and like rate by duration band and caption status."""
    keys = ["duration_band", "caption_status"]
    banded_videos = videos.withColumn(
        "duration_band", duration_band(F.col("duration_secs"))
    )
    has_likes_and_views = F.isnotnull("like_count") & F.isnotnull("view_count")
    total_likes = decimal_sum(F.when(has_likes_and_views, F.col("like_count")))
    total_views = decimal_sum(F.when(has_likes_and_views, F.col("view_count")))
    metrics = banded_videos.groupBy(keys).agg(
        F.count("*").alias("video_count"),
        safe_divide(total_likes, total_views).alias("like_rate"),
    )
    return lookup(
        metrics, median_per_group(banded_videos, keys, "view_count"), keys, "left"
    ).select(*keys, "video_count", F.col("median").alias("median_views"), "like_rate")


def publish_slot_performance(warehouse: Tables) -> DataFrame:
    """Compute views relative to each video's channel baseline, by publish weekday and hour.

    Views are normalised per channel on a log scale so that the publishing schedules of large
    channels do not dominate the result.
    """
    videos = warehouse.videos.filter(
        F.isnotnull("published_date") & (F.col("view_count") >= 0)
    )
    slots = videos.groupBy(
        "playlist_id",
        (F.weekday("published_date") + 1).alias("iso_weekday"),
        F.hour("published_date").alias("publish_hour"),
    ).agg(F.count("*").alias("videos"), F.sum(F.log1p("view_count")).alias("log_views"))
    slots = with_channel(slots, warehouse)
    baselines = slots.groupBy("channel_id").agg(
        (F.sum("log_views") / F.sum("videos")).alias("usual")
    )
    log_lift = F.col("log_views") - F.col("videos") * F.col("usual")
    return (
        lookup(slots, baselines, ["channel_id"])
        .groupBy("iso_weekday", "publish_hour")
        .agg(
            F.sum("videos").alias("video_count"),
            F.exp(F.sum(log_lift) / F.sum("videos")).alias("view_factor"),
        )
    )


def breakout_videos(
    warehouse: Tables, factor: float = 10, min_videos: int = 5
) -> DataFrame:
    """Return videos with at least ``factor`` times their channel's median views.

    Only channels with a positive median over at least ``min_videos`` videos are considered.
    """
    medians = median_per_group(channel_videos(warehouse), ["channel_id"], "view_count")
    medians = medians.filter(
        (F.col("value_count") >= min_videos) & (F.col("median") > 0)
    )
    medians_by_playlist = lookup(playlist_channels(warehouse), medians, ["channel_id"])
    return (
        warehouse.videos.join(medians_by_playlist, "playlist_id")
        .filter(F.col("view_count") >= factor * F.col("median"))
        .select(
            "video_id",
            "channel_id",
            "video_name",
            "view_count",
            F.col("median").alias("median_views"),
            (F.col("view_count") / F.col("median")).alias("view_multiple"),
        )
    )
