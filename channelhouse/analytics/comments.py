"""Comment analytics: per-video coverage and timing, and copy-paste spam detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import safe_divide, total
from channelhouse.functions.text import canonical_message, known_author
from channelhouse.functions.walltime import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    seconds_interval,
)
from channelhouse.model import Tables
from channelhouse.operators.joins import lookup, salted_lookup
from channelhouse.operators.ordered import median_per_group, ordered_scan
from channelhouse.reports.links import video_channels
from channelhouse.sources.scratch import staged_table


def comment_coverage(warehouse: Tables) -> DataFrame:
    """Compare each video's reported comment count with the number stored in the warehouse."""
    comment_counts = warehouse.comments.groupBy("video_id").agg(
        F.count("*").alias("stored")
    )
    reported_count = F.col("comment_count")
    stored_count = F.coalesce("stored", F.lit(0))
    return warehouse.videos.join(comment_counts, "video_id", "left").select(
        "video_id",
        "video_name",
        reported_count,
        stored_count.alias("stored_comments"),
        (reported_count - stored_count).alias("missing_comments"),
        safe_divide(stored_count, reported_count).alias("coverage"),
    )


def comment_delay_per_video(warehouse: Tables) -> DataFrame:
    """Summarize the delay from publication to comment for each video.

    Comments posted before publication have a negative delay.
    """
    publish_dates = warehouse.videos.select("video_id", "published_date")
    delay_micros = micros_between(
        F.col("published_date"), F.col("comment_published_date")
    )
    joined = salted_lookup(
        warehouse.comments, publish_dates, "video_id", spread_by="comment_id"
    )
    delays = joined.withColumn("delay", delay_micros)
    is_first_day = F.col("delay").between(0, MICROS_PER_DAY - 1)
    return median_per_group(
        delays,
        ["video_id"],
        "delay",
        F.min("delay").alias("first"),
        total(F.when(is_first_day, F.col("copies"))).alias("first_day_comments"),
    ).select(
        "video_id",
        F.col("value_count").alias("comment_total"),
        (F.col("first") / MICROS_PER_SECOND).alias("first_delay_secs"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_delay_secs"),
        "first_day_comments",
    )


def peak_comment_hour(comments: DataFrame, window_secs: int = 3600) -> DataFrame:
    """Find the sliding window of ``window_secs`` with the most comments for each video.

    Windows start at a comment's timestamp, and ties go to the earliest window.

    Uses a sweep line over the window start: a comment enters just after its timestamp minus the
    window length and exits just after its timestamp. A running sum of these events counts every
    window in linear time, and parallelizes across tasks even if all comments fall in one hour.
    """
    comment_time = F.col("comment_published_date")
    events = F.array(
        F.struct(
            (comment_time - seconds_interval(window_secs)).alias("at"),
            F.lit(1).alias("change"),
        ),
        F.struct(comment_time.alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        comments.filter(F.isnotnull("video_id") & comment_time.isNotNull())
        .select("video_id", F.inline(events))
        .groupBy("video_id", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") < 0).alias("posted"),
        )
    )
    running_totals = ordered_scan(deltas, ["video_id"], ["at"], running=["change"])
    window_count = F.col("running_change") - F.col("change")
    return (
        running_totals.filter(F.col("posted") > 0)
        .groupBy("video_id")
        .agg(
            F.min_by("at", F.struct(-window_count, "at")).alias("peak_start"),
            F.max(window_count).alias("peak_comments"),
            F.sum("posted").alias("comment_total"),
        )
    )


def pasted_comment_campaigns(
    warehouse: Tables, min_length: int = 20, min_channels: int = 3
) -> DataFrame:
    """Find messages of at least ``min_length`` characters posted on ``min_channels`` or more channels.

    Most comments are unique, so 8-byte hashes are counted first and only the text of duplicates is
    shuffled. Duplicates are then grouped by full text, so hash collisions do not affect the result.
    """
    message = canonical_message(F.col("comment_text")).alias("message")
    digest = F.when(F.length("message") >= min_length, F.xxhash64("message"))
    comments = warehouse.comments.select(
        "video_id", "comment_author", "comment_published_date", message
    )
    comments = staged_table(comments.withColumn("digest", digest)).filter(
        F.isnotnull("digest")
    )
    duplicate_digests = (
        comments.groupBy("digest").count().filter(F.col("count") >= min_channels)
    )
    candidates = lookup(comments, duplicate_digests, ["digest"], "left_semi")
    return (
        lookup(candidates, video_channels(warehouse), ["video_id"])
        .groupBy("message")
        .agg(
            F.count("*").alias("comment_total"),
            F.count_distinct("video_id").alias("video_count"),
            F.count_distinct("channel_id").alias("channel_count"),
            F.count_distinct(known_author()).alias("author_count"),
            F.min("comment_published_date").alias("first_posted"),
            F.max("comment_published_date").alias("last_posted"),
        )
        .filter(F.col("channel_count") >= min_channels)
    )
