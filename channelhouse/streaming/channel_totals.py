"""Maintain per-channel aggregates from a stream of video snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.arithmetic import exact_mean, total, decimal_sum
from channelhouse.sources.store import Store, Version
from channelhouse.streaming.keyed_table import KeyedTable, hash_section
from channelhouse.streaming.runner import start_stream

_METRIC_COLUMNS = ["view_count", "like_count", "duration_secs"]
SNAPSHOT_COLUMNS = ["harvested_at", "record_id", "channel_id", *_METRIC_COLUMNS]

CURRENT_VIDEOS = KeyedTable(
    "current_videos",
    "channel_id string, video_id string, view_count bigint, like_count bigint, "
    "duration_secs bigint",
    keys=("channel_id", "video_id"),
    section=lambda: hash_section("channel_id"),
)
CHANNEL_TOTALS = KeyedTable(
    "channel_totals",
    "channel_id string, video_count bigint, total_views bigint, max_likes bigint, "
    "avg_duration_secs decimal(24,4)",
    keys=("channel_id",),
)


def start_channel_totals(
    video_records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``CHANNEL_TOTALS`` from the latest snapshot of each video.

    A stateful aggregation tracks each video's latest snapshot and the small set of channels it has
    belonged to, and emits only the videos in the current micro-batch. A new snapshot can lower a
    maximum or move a video to another channel, so totals cannot be updated with deltas and are
    recomputed for the affected channels.
    """
    videos = video_records.groupBy("video_id").agg(
        F.max(F.struct(SNAPSHOT_COLUMNS)).alias("latest"),
        F.collect_set("channel_id").alias("homes"),
    )
    return start_stream(videos, store, "channel_totals", _apply_snapshots, every)


def _apply_snapshots(videos: DataFrame, version: Version) -> None:
    changes = videos.select("*", F.explode("homes").alias("channel_id")).select(
        "channel_id",
        "video_id",
        *(f"latest.{name}" for name in _METRIC_COLUMNS),
        (~F.col("channel_id").eqNullSafe(F.col("latest.channel_id"))).alias("deleted"),
    )
    CURRENT_VIDEOS.upsert(version, changes)

    affected_channels = changes.select("channel_id").distinct()
    mean_duration = exact_mean(
        decimal_sum(F.col("duration_secs")), F.count("duration_secs")
    )
    totals = (
        CURRENT_VIDEOS.read(version, among=affected_channels)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("video_count"),
            total("view_count").alias("total_views"),
            F.max("like_count").alias("max_likes"),
            mean_duration.alias("avg_duration_secs"),
        )
    )
    totals = affected_channels.join(totals, "channel_id", "left")
    CHANNEL_TOTALS.upsert(
        version, totals.withColumn("deleted", F.isnull("video_count"))
    )
