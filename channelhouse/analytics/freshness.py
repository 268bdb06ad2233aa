"""Prioritize channels for the next harvest when the API quota doesn't cover them all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.extraction.endpoints import MAX_VIDEOS
from channelhouse.functions.arithmetic import safe_divide
from channelhouse.functions.walltime import MICROS_PER_DAY, micros_between
from channelhouse.model import Tables
from channelhouse.operators.groups import recency_key
from channelhouse.operators.ordered import ordered_scan

# A harvest requests the channel, its playlists and a search page, plus two calls per video.
CALLS_PER_CHANNEL = 3
CALLS_PER_VIDEO = 2


def harvest_priorities(lake: Tables, max_videos: int = MAX_VIDEOS) -> DataFrame:
    """Rank all channels by refresh priority. Filter on ``calls_so_far`` to fit an API quota.

    ``unseen_views`` extrapolates a channel's observed daily view gain from its last fetch to the
    latest fetch of any channel. Channels are ranked by unseen views per API call. Those observed
    for less than a day have no rate yet and rank first, least recently fetched first.
    ``api_calls`` assumes the video count of the channel's latest batch with videos, capped at the
    harvest limit ``max_videos``.
    """
    harvested_at = F.col("harvested_at")
    views = F.col("channel_views").cast("double")
    observed_at, order_key = (
        F.when(views.isNotNull(), value) for value in (harvested_at, recency_key())
    )
    observed_days = (
        micros_between(F.min(observed_at), F.max(observed_at)) / MICROS_PER_DAY
    )
    view_gain = F.greatest(
        F.max_by(views, order_key) - F.min_by(views, order_key), F.lit(0)
    )
    channel_stats = lake.channels.groupBy("channel_id").agg(
        F.max(harvested_at).alias("last_harvested"),
        F.when(observed_days >= 1, safe_divide(view_gain, observed_days)).alias(
            "views_per_day"
        ),
    )
    video_counts = (
        lake.videos.groupBy("channel_id", "batch_id")
        .count()
        .groupBy("channel_id")
        .agg(F.least(F.max_by("count", "batch_id"), F.lit(max_videos)).alias("videos"))
    )
    latest_harvested_at = lake.channels.select(F.max(harvested_at)).scalar()
    stale_days = (
        micros_between(F.col("last_harvested"), latest_harvested_at) / MICROS_PER_DAY
    )
    estimates = channel_stats.join(video_counts, "channel_id", "left").select(
        "channel_id",
        "last_harvested",
        (F.col("views_per_day") * stale_days).alias("unseen_views"),
        (CALLS_PER_CHANNEL + CALLS_PER_VIDEO * F.coalesce("videos", F.lit(0))).alias(
            "api_calls"
        ),
    )
    ranked = ordered_scan(
        estimates.withColumn("best_first", -F.col("unseen_views") / F.col("api_calls")),
        [],
        ["best_first", "last_harvested", "channel_id"],
        running=["api_calls"],
    )
    cumulative_calls = F.col("running_api_calls").alias("calls_so_far")
    return ranked.select(
        F.col("position").alias("place"), *estimates.columns, cumulative_calls
    )
