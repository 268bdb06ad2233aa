"""Channel performance and publishing metrics, keyed by channel ID because names are not unique."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import (
    safe_divide,
    round_score,
    total,
    decimal_sum,
)
from channelhouse.functions.text import known_author, words
from channelhouse.functions.walltime import (
    MICROS_PER_SECOND,
    micros_between,
    week_start,
)
from channelhouse.model import Tables
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import median_per_group, ordered_scan
from channelhouse.reports.links import channel_comments, channel_videos, with_channel
from channelhouse.sources.scratch import checkpoint


def channel_scorecard(warehouse: Tables) -> DataFrame:
    """Return one row per channel with size, audience and engagement metrics.

    ``stated_comments`` sums the platform-reported counts; ``stored_comments`` counts stored rows.
    ``view_coverage`` is the fraction of the channel's views accounted for by stored videos.
    """
    video_stats = channel_videos(warehouse).groupBy("channel_id")
    video_stats = video_stats.agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("video_views"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("stated_comments"),
        F.max("published_date").alias("last_published"),
    )
    comment_stats = channel_comments(warehouse).groupBy("channel_id")
    comment_stats = comment_stats.agg(
        F.count("*").alias("stored_comments"),
        F.count_distinct(known_author()).alias("commenters"),
    )
    count_cols = [
        "video_count",
        "video_views",
        "likes",
        "stated_comments",
        *comment_stats.columns[1:],
    ]
    engagements = F.col("likes").cast("double") + F.col("stated_comments")
    return (
        warehouse.channels.join(video_stats, "channel_id", "left")
        .join(comment_stats, "channel_id", "left")
        .fillna(0, count_cols)
        .select(
            "channel_id",
            "channel_name",
            "subscription_count",
            "channel_views",
            *count_cols,
            "last_published",
            safe_divide(engagements, F.col("video_views")).alias("engagement_rate"),
            safe_divide(F.col("video_views"), F.col("channel_views")).alias(
                "view_coverage"
            ),
        )
    )


def top_videos_per_channel(warehouse: Tables, top_n: int = 3) -> DataFrame:
    """Return each channel's most viewed videos with their share of its total video views."""
    videos = warehouse.videos.filter(F.isnotnull("view_count"))
    sort_order = [F.desc("view_count"), "video_id"]
    candidates = top_n_per_group(videos, ["playlist_id"], sort_order, top_n).drop(
        "place"
    )
    top_videos = top_n_per_group(
        with_channel(candidates, warehouse), ["channel_id"], sort_order, top_n
    )
    playlist_views = videos.groupBy("playlist_id").agg(
        decimal_sum(F.col("view_count")).alias("views")
    )
    by_channel = with_channel(playlist_views, warehouse).groupBy("channel_id")
    return top_videos.join(
        by_channel.agg(F.sum("views").alias("views")), "channel_id"
    ).select(
        "channel_id",
        "place",
        "video_id",
        "video_name",
        "view_count",
        safe_divide(F.col("view_count"), F.col("views")).alias("view_share"),
    )


def publishing_rollup(warehouse: Tables) -> DataFrame:
    """Roll up video count, views and duration by channel, year and month.

    ``grain`` identifies each row's aggregation level.
    """
    monthly_stats = (
        warehouse.videos.filter(F.isnotnull("published_date"))
        .groupBy(
            "playlist_id",
            F.year("published_date").alias("publish_year"),
            F.month("published_date").alias("publish_month"),
        )
        .agg(
            F.count("*").alias("video_count"),
            total("view_count").alias("total_views"),
            total("duration_secs").alias("total_duration_secs"),
        )
    )
    rollup_cols = ["channel_id", "publish_year", "publish_month"]
    metric_cols = ["video_count", "total_views", "total_duration_secs"]
    grain = F.get(
        F.lit(["month", "year", "channel", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        with_channel(monthly_stats, warehouse)
        .rollup(rollup_cols)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("grain", *rollup_cols, *metric_cols)
    )


def upload_cadence(warehouse: Tables) -> DataFrame:
    """Compute each channel's median and maximum gap between uploads and longest weekly streak."""
    videos = channel_videos(warehouse).filter(F.isnotnull("published_date"))
    videos = videos.select(
        "channel_id", "video_id", F.col("published_date").alias("time")
    )
    lagged = ordered_scan(
        videos, ["channel_id"], ["time", "video_id"], previous=["time"]
    )
    gap_micros = micros_between(F.col("previous_time"), F.col("time"))
    uploads = checkpoint(
        lagged.select(
            "channel_id",
            gap_micros.alias("gap"),
            week_start(F.col("time")).alias("week"),
        )
    )
    gap_stats = median_per_group(
        uploads, ["channel_id"], "gap", F.max("gap").alias("longest")
    )
    return (
        _compute_weekly_streaks(uploads)
        .join(gap_stats, "channel_id", "left")
        .select(
            "channel_id",
            "video_count",
            (F.col("median") / MICROS_PER_SECOND).alias("median_gap_secs"),
            (F.col("longest") / MICROS_PER_SECOND).alias("longest_gap_secs"),
            "longest_streak_weeks",
        )
    )


def _compute_weekly_streaks(uploads: DataFrame) -> DataFrame:
    """Compute each channel's video count and longest weekly streak using gaps and islands.

    Consecutive weeks share the same offset from their row number. Uploads are pre-aggregated, so
    each window partition holds one row per week.
    """
    weekly_counts = uploads.groupBy("channel_id", "week").agg(
        F.count("*").alias("videos")
    )
    row_number = F.row_number().over(Window.partitionBy("channel_id").orderBy("week"))
    return (
        weekly_counts.withColumn("streak", F.unix_date("week") - 7 * row_number)
        .groupBy("channel_id", "streak")
        .agg(F.sum("videos").alias("videos"), F.count("*").cast("int").alias("weeks"))
        .groupBy("channel_id")
        .agg(
            F.sum("videos").alias("video_count"),
            F.max("weeks").alias("longest_streak_weeks"),
        )
    )


def channel_keywords(warehouse: Tables, top_n: int = 5) -> DataFrame:
    """Return each channel's top title words by TF-IDF, treating each channel as a document."""
    tokens = channel_videos(warehouse).select(
        "channel_id", F.explode(words(F.col("video_name"))).alias("word")
    )
    term_freqs = checkpoint(
        tokens.groupBy("channel_id", "word").agg(F.count("*").alias("occurrences"))
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("channel_count"))
    num_channels = term_freqs.select(F.count_distinct("channel_id")).scalar()
    scored = lookup(term_freqs, doc_freqs, ["word"]).withColumn(
        "score", F.col("occurrences") * F.ln(num_channels / F.col("channel_count"))
    )
    sort_order = [round_score(F.col("score")).desc(), "word"]
    top_words = top_n_per_group(scored, ["channel_id"], sort_order, top_n)
    return top_words.select(
        "channel_id", "place", "word", "occurrences", "channel_count", "score"
    )
