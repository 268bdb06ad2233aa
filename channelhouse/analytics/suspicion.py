"""Detect signs of purchased or automated engagement. Flags warrant review but don't prove fraud."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.growth import with_previous_snapshot
from channelhouse.functions.arithmetic import safe_divide
from channelhouse.functions.text import canonical_message, known_author
from channelhouse.model import Tables
from channelhouse.operators.groups import get_latest_records
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import checkpoint

_COUNTER_COLUMNS = ("view_count", "like_count")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging a metric. The ``min_`` fields filter out small-sample noise."""

    min_views: int = 500
    min_likes: int = 20
    min_comments: int = 5
    view_loss: float = 0.05
    imbalance: float = 2.0
    comment_share: float = 0.5
    pasted_length: int = 20
    pasted_videos: int = 3


def suspicious_engagement(
    lake: Tables, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per video that triggers any of these ``signals``, with the underlying metrics.

    * ``views_removed``: views dropped between harvests, e.g. when the platform removes fake views;
    * ``views_without_likes``: far fewer new likes than the previous like rate predicts;
    * ``likes_without_views``: far more new likes than the previous like rate predicts;
    * ``more_reactions_than_views``: the like count or comment count exceeds the view count;
    * ``pasted_comments``: a large share of the comments is duplicated on several other videos;
    * ``dominant_author``: a single author wrote a large share of the comments.

    Viral videos gain views and likes together, so they are not flagged.
    """
    reaction_rate = safe_divide(
        F.greatest("like_count", "comment_count"), F.col("view_count")
    )
    videos = get_latest_records(lake.videos, "video_id").select(
        "video_id",
        "channel_id",
        F.when(F.col("view_count") >= thresholds.min_views, reaction_rate).alias(
            "reactions_per_view"
        ),
    )
    metrics = videos.join(
        _compute_counter_metrics(lake.videos, thresholds), "video_id", "left"
    ).join(_compute_comment_metrics(lake.comments, thresholds), "video_id", "left")
    rules = {
        "views_removed": F.col("view_loss") >= thresholds.view_loss,
        "views_without_likes": F.col("view_lead") >= thresholds.imbalance,
        "likes_without_views": F.col("like_lead") >= thresholds.imbalance,
        "more_reactions_than_views": F.col("reactions_per_view") > 1,
        "pasted_comments": F.col("pasted_share") >= thresholds.comment_share,
        "dominant_author": F.col("top_author_share") >= thresholds.comment_share,
    }
    signals = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    return metrics.filter(F.size(signals) > 0).select(
        *metrics.columns[:2],
        F.size(signals).alias("signal_count"),
        F.array_join(signals, ",").alias("signals"),
        *metrics.columns[2:],
    )


def _compute_counter_metrics(
    video_records: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each video's maximum view loss and view/like imbalances between consecutive harvests.

    The previous like count is subject to sampling noise, so ``view_lead`` and ``like_lead`` each
    use the bound of its confidence interval that is least likely to flag the video. The minimum
    counts only determine whether a pair of snapshots is evaluated.
    """
    prev_views, prev_likes = (
        F.col(f"previous_{name}").cast("double") for name in _COUNTER_COLUMNS
    )
    view_delta, like_delta = (
        F.col(name).cast("double") - F.col(f"previous_{name}")
        for name in _COUNTER_COLUMNS
    )
    # Videos with hidden likes also report a like count of 0.
    has_like_rate = (F.col("like_count") > 0) & (prev_likes > 0) & (prev_views > 0)
    min_expected_likes, max_expected_likes = (
        safe_divide(view_delta * (F.sqrt(prev_likes) + sign) ** 2, prev_views)
        for sign in (-1, 1)
    )
    expects_likes = (
        has_like_rate
        & (view_delta >= thresholds.min_views)
        & (min_expected_likes >= thresholds.min_likes)
    )
    has_like_gain = (
        has_like_rate & (view_delta >= 0) & (like_delta >= thresholds.min_likes)
    )
    view_loss = F.when(
        prev_views >= thresholds.min_views, safe_divide(-view_delta, prev_views)
    )
    return (
        with_previous_snapshot(video_records)
        .groupBy("video_id")
        .agg(
            F.greatest(F.lit(0.0), F.max(view_loss)).alias("view_loss"),
            F.max(
                F.when(
                    expects_likes, min_expected_likes / F.greatest(like_delta, F.lit(1))
                )
            ).alias("view_lead"),
            F.max(
                F.when(
                    has_like_gain, like_delta / F.greatest(max_expected_likes, F.lit(1))
                )
            ).alias("like_lead"),
        )
    )


def _compute_comment_metrics(
    comment_records: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the pasted-comment share and top-author share of each video with enough comments."""
    message = canonical_message(F.col("comment_text"))
    hashed_comments = comment_records.filter(F.isnotnull("comment_id")).withColumn(
        "digest",
        F.when(F.length(message) >= thresholds.pasted_length, F.unhex(F.md5(message))),
    )
    comments = get_latest_records(hashed_comments, "comment_id")
    comments = checkpoint(
        comments.select("video_id", known_author().alias("author"), "digest")
    )
    pasted_digests = (
        comments.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            (F.count_distinct("video_id") >= thresholds.pasted_videos).alias(
                "is_pasted"
            )
        )
        .filter("is_pasted")
    )
    known_author_comments = F.when(F.isnotnull("author"), F.col("comments"))
    return (
        lookup(comments, pasted_digests, ["digest"], "left")
        .groupBy("video_id", "author")
        .agg(F.count("*").alias("comments"), F.count("is_pasted").alias("pasted"))
        .groupBy("video_id")
        .agg(
            F.sum("comments").alias("comment_total"),
            (F.sum("pasted") / F.sum("comments")).alias("pasted_share"),
            (F.max(known_author_comments) / F.sum("comments")).alias(
                "top_author_share"
            ),
        )
        .filter(F.col("comment_total") >= thresholds.min_comments)
        .drop("comment_total")
    )
