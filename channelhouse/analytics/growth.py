"""Growth metrics computed from the snapshots that repeated harvests append to the lake.

Window functions run after snapshots are deduplicated to one per week or batch, so partition size
is bounded by the time range rather than by how often an ID was harvested.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.walltime import MICROS_PER_DAY, micros_between, week_start
from channelhouse.operators.groups import recency_key, top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan


def _get_latest_per_week(
    records: DataFrame, key_col: str, metric_col: str
) -> DataFrame:
    """Return the latest non-null value of ``metric_col`` per key and observed week."""
    return (
        records.filter(F.isnotnull(metric_col))
        .groupBy(key_col, week_start(F.col("harvested_at")).alias("week_start"))
        .agg(F.max_by(metric_col, recency_key()).alias(metric_col))
    )


def weekly_subscribers(channel_records: DataFrame) -> DataFrame:
    """Return each channel's weekly subscriber count since first observed, forward-filling gaps."""
    subscribers = F.col("subscription_count")
    weekly_snapshots = _get_latest_per_week(
        channel_records, "channel_id", "subscription_count"
    )
    latest_week = channel_records.filter(subscribers.isNotNull())
    latest_week = latest_week.select(week_start(F.max("harvested_at"))).scalar()
    channel_window = Window.partitionBy("channel_id").orderBy("week_start")
    intervals = weekly_snapshots.withColumns(
        {
            "change": subscribers - F.lag(subscribers).over(channel_window),
            "until": F.date_sub(F.lead("week_start").over(channel_window), 7),
        }
    )
    interval_days = F.datediff(F.coalesce("until", latest_week), "week_start")
    day_offsets = F.sequence(F.lit(0), interval_days, F.lit(7))
    is_observed = F.col("days") == 0
    return intervals.withColumn("days", F.explode(day_offsets)).select(
        "channel_id",
        F.date_add("week_start", "days").alias("week_start"),
        subscribers,
        is_observed.alias("observed"),
        F.when(is_observed, F.col("change")).otherwise(0).alias("weekly_change"),
    )


def with_previous_snapshot(video_records: DataFrame) -> DataFrame:
    """Add the prior snapshot's values as ``previous_*`` columns, plus the view and like deltas.

    Each video's first snapshot has no predecessor and is dropped.
    """
    metric_cols = ["view_count", "like_count"]
    snapshots = (
        video_records.filter(F.isnotnull("view_count"))
        .groupBy("video_id", "harvested_at")
        .agg(*(F.max_by(name, "record_id").alias(name) for name in metric_cols))
    )
    lagged = ordered_scan(
        snapshots,
        ["video_id"],
        ["harvested_at"],
        previous=["harvested_at", *metric_cols],
    )
    return lagged.filter(F.isnotnull("previous_harvested_at")).withColumns(
        {
            "view_gain": F.col("view_count") - F.col("previous_view_count"),
            "like_gain": F.col("like_count") - F.col("previous_like_count"),
        }
    )


def video_view_growth(video_records: DataFrame) -> DataFrame:
    """Compute each video's change in views and likes between consecutive harvests."""
    elapsed_days = (
        micros_between(F.col("previous_harvested_at"), F.col("harvested_at"))
        / MICROS_PER_DAY
    )
    return with_previous_snapshot(video_records).select(
        "video_id",
        "harvested_at",
        F.col("previous_harvested_at").alias("previous_at"),
        "view_gain",
        "like_gain",
        (F.col("view_gain") / elapsed_days).alias("views_per_day"),
    )


def trending_videos(
    video_records: DataFrame, top_n: int = 10, min_views: int = 100
) -> DataFrame:
    """Return each week's ``top_n`` videos by relative view growth.

    Videos with fewer than ``min_views`` previous views are excluded, as a small baseline inflates
    the growth rate.
    """
    video_window = Window.partitionBy("video_id").orderBy("week_start")
    lagged = _get_latest_per_week(video_records, "video_id", "view_count").withColumns(
        {
            "previous_views": F.lag("view_count").over(video_window),
            "weeks": F.datediff("week_start", F.lag("week_start").over(video_window))
            / 7,
        }
    )
    views = F.col("view_count")
    previous_views = F.col("previous_views")
    growing_videos = lagged.filter(
        (previous_views >= min_views) & (views > previous_views)
    ).withColumn(
        "weekly_growth",
        F.try_divide(views - previous_views, previous_views * F.col("weeks")),
    )
    top_videos = top_n_per_group(
        growing_videos, ["week_start"], [F.desc("weekly_growth"), "video_id"], top_n
    )
    return top_videos.select(
        "week_start", "place", "video_id", previous_views, views, "weekly_growth"
    )


def catalog_changes(video_records: DataFrame) -> DataFrame:
    """Detect videos ``added`` to or ``dropped`` from a channel's list between consecutive batches."""
    records = video_records.filter(F.isnotnull("channel_id"))
    batch_ids = F.sort_array(F.collect_set("batch_id"))
    video_batches = records.groupBy("channel_id", "video_id").agg(
        batch_ids.alias("listed_in")
    )
    channel_batches = records.groupBy("channel_id").agg(batch_ids.alias("harvests"))

    def detect_change(batch_id: Column, index: Column) -> Column:
        previous_batch_id = F.get("harvests", index - 1)
        is_listed = F.array_contains("listed_in", batch_id)
        return F.when(
            is_listed != F.array_contains("listed_in", previous_batch_id),
            F.struct(
                batch_id.alias("batch_id"),
                previous_batch_id.alias("previous_batch_id"),
                F.when(is_listed, "added").otherwise("dropped").alias("change_kind"),
            ),
        )

    changes = lookup(
        video_batches, channel_batches.filter(F.size("harvests") > 1), ["channel_id"]
    ).select(
        "channel_id",
        "video_id",
        F.inline(F.array_compact(F.transform("harvests", detect_change))),
    )
    return changes.select(
        "channel_id", "batch_id", "video_id", "previous_batch_id", "change_kind"
    )
