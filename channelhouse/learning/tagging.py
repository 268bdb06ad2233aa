"""Suggest tags for new videos based on word-tag co-occurrence in older videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.tags import get_latest_videos
from channelhouse.functions.text import words
from channelhouse.functions.walltime import midnight
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import checkpoint

# Smoothing to down-weight chance co-occurrences: DISCOUNT is subtracted from each word-tag count,
# and PRIOR_VIDEOS is added to each word's video count in the denominator.
DISCOUNT = 0.7
PRIOR_VIDEOS = 10


def suggest_tags(
    video_records: DataFrame, train_before: str = "2023-01-01", count: int = 3
) -> DataFrame:
    """Suggest ``count`` tags for each video published since ``train_before``, using only its text.

    A rule's strength is how much more likely a tag is on videos containing a word than on videos
    overall. A tag's score is the maximum strength of its rules across the video's words, however
    low. A video's top tags are therefore always among the top ``count`` rules of its words, so only
    those rules are joined. Remaining slots are backfilled with the most frequent tags, which get
    negative scores.
    """
    text = F.concat_ws(" ", "video_name", "video_description")
    videos = checkpoint(
        get_latest_videos(video_records).select(
            "video_id",
            "tags",
            F.array_distinct(words(text)).alias("words"),
            (F.col("published_date") < midnight(train_before)).alias("is_old"),
        )
    )
    train_df = videos.filter(F.col("is_old") & (F.size("tags") > 0))
    scoring_df = videos.filter(~F.col("is_old"))
    tag_counts = _count_videos_by_element(train_df, "tags", "tag")

    video_words = scoring_df.select("video_id", F.explode("words").alias("word"))
    order = [F.desc("strength"), "tag"]
    rules = top_n_per_group(
        _build_tag_rules(train_df, tag_counts), ["word"], order, count
    )
    rule_candidates = lookup(video_words, rules, ["word"])
    frequent_tag_rows = (
        tag_counts.orderBy(F.desc("tag_videos"), "tag").limit(count).collect()
    )
    frequent_tags = F.lit([row.tag for row in frequent_tag_rows]).cast("array<string>")
    fallback_candidates = scoring_df.select(
        "video_id", F.posexplode(frequent_tags).alias("rank", "tag")
    ).select("video_id", "tag", (1 / (F.col("rank") + 2) - 1).alias("strength"))
    scores = (
        fallback_candidates.unionByName(
            rule_candidates.select(fallback_candidates.columns)
        )
        .groupBy("video_id", "tag")
        .agg(F.max("strength").alias("score"))
    )
    top_tags = top_n_per_group(scores, ["video_id"], [F.desc("score"), "tag"], count)
    return top_tags.select("video_id", "place", "tag", "score")


def _count_videos_by_element(
    train_df: DataFrame, array_col: str, element_col: str
) -> DataFrame:
    elements = train_df.select(F.explode(array_col).alias(element_col))
    return elements.groupBy(element_col).agg(
        F.count("*").alias(f"{element_col}_videos")
    )


def _build_tag_rules(train_df: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Return ``word, tag, strength`` for pairs that co-occur more often than expected by chance."""
    cooccurrences = (
        train_df.select("tags", F.explode("words").alias("word"))
        .select("word", F.explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .agg((F.count("*") - DISCOUNT).alias("sightings"))
    )
    with_word_counts = lookup(
        cooccurrences, _count_videos_by_element(train_df, "words", "word"), ["word"]
    )
    total_videos = train_df.select(F.count("*")).scalar()
    expected_count = F.col("word_videos") * (F.col("tag_videos") / total_videos)
    strength = (F.col("sightings") - expected_count) / (
        F.col("word_videos") + PRIOR_VIDEOS
    )
    rules = lookup(with_word_counts, tag_counts, ["tag"]).select(
        "word", "tag", strength.alias("strength")
    )
    return rules.filter(F.col("strength") > 0)
