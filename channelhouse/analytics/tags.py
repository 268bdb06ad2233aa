"""Tag performance, tag co-occurrence and video similarity. Tags are stored only in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import safe_divide, total
from channelhouse.functions.text import tag_set
from channelhouse.operators.groups import get_latest_records
from channelhouse.operators.neighbours import find_similar_items
from channelhouse.operators.overlap import find_overlapping_sets
from channelhouse.sources.scratch import checkpoint


def get_latest_videos(video_records: DataFrame) -> DataFrame:
    """Return the latest record for each video, with ``tags`` normalised and deduplicated."""
    return get_latest_records(video_records, "video_id").withColumn(
        "tags", tag_set(F.col("tags"))
    )


def tag_performance(video_records: DataFrame) -> DataFrame:
    """Aggregate video and channel counts, views, likes and like rate per tag."""
    total_views = total("view_count")
    total_likes = total("like_count")
    return (
        get_latest_videos(video_records)
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("video_count"),
            F.count_distinct("channel_id").alias("channel_count"),
            total_views.alias("total_views"),
            total_likes.alias("total_likes"),
            safe_divide(total_likes, total_views).alias("like_rate"),
        )
    )


def tag_pairs(video_records: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_videos`` videos.

    ``lift`` is the ratio of observed co-occurrences to those expected if the tags were independent.
    """
    videos = checkpoint(get_latest_videos(video_records).select("video_id", "tags"))
    tagged_video_count = videos.select(F.count_if(F.size("tags") > 0)).scalar()
    memberships = videos.select(F.explode("tags"), "video_id").toDF("set_id", "member")
    pairs = find_overlapping_sets(memberships, min_videos).toDF(
        "tag_a", "tag_b", "pair_videos", "videos_a", "videos_b"
    )
    lift_numerator = F.col("pair_videos").cast("double") * tagged_video_count
    lift_denominator = F.col("videos_a").cast("double") * F.col("videos_b")
    return pairs.withColumn("lift", lift_numerator / lift_denominator)


def related_videos(video_records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return up to ``top_n`` related videos per video, with tag Jaccard similarity >= 0.5."""
    items = get_latest_videos(video_records).select(
        F.col("video_id").alias("item_id"), F.col("tags").alias("tokens")
    )
    return find_similar_items(items, top_n).toDF(
        "video_id", "related_video_id", "similarity"
    )
