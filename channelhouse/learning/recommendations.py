"""Recommend channels to commenters using association rules mined from comment histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.audience import get_audience_comments
from channelhouse.functions.walltime import midnight
from channelhouse.model import Tables
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.sources.scratch import staged_table

_INTERACTION_KEYS = ["comment_author", "channel_id"]
# Smoothing term added to each channel's vote total to down-weight chance co-occurrences.
PRIOR_VOTES = 10


def recommend_channels(
    warehouse: Tables, train_before: str = "2023-07-01", count: int = 5
) -> DataFrame:
    """Recommend ``count`` channels that each author had not commented on before ``train_before``.

    A candidate's score is the highest confidence of any rule from one of the author's channels to
    that candidate. Channels with no matching rule are backfilled by popularity with negative
    scores, so an author gets fewer than ``count`` only if no unseen channels remain.

    There is no minimum confidence. Each channel's rules are scanned in descending confidence order,
    in growing batches, until the next rule can no longer enter the author's top ``count``.
    """
    comments = get_audience_comments(warehouse)
    first_comments = (
        comments.filter(F.col("comment_published_date") < midnight(train_before))
        .groupBy(_INTERACTION_KEYS)
        .agg(F.min("comment_published_date").alias("since"), F.lit(1).alias("channels"))
    )
    interactions = ordered_scan(
        first_comments,
        ["comment_author"],
        ["since", "channel_id"],
        running=["channels"],
    )
    interactions = staged_table(
        interactions.select(*_INTERACTION_KEYS, "position", "total_channels")
    )
    rules = staged_table(_build_ranked_rules(interactions))

    top_channels = _get_popular_channels(interactions, count)
    unresolved = interactions.select(_INTERACTION_KEYS)
    max_rank = 0
    while True:
        ranks = F.sequence(
            F.lit(max_rank + 1), F.lit(max_rank := max(2 * count, 6 * max_rank))
        )
        rule_keys = unresolved.withColumn("rank", F.explode(ranks))
        candidates = lookup(rule_keys, rules, ["channel_id", "rank"]).select(
            "comment_author", F.col("suggested").alias("channel_id"), "score"
        )
        top_channels = staged_table(
            _get_top_unseen_channels(
                top_channels.select(candidates.columns).union(candidates),
                interactions,
                count,
            )
        )
        unresolved = staged_table(
            _filter_unresolved_interactions(
                unresolved, rules, max_rank + 1, top_channels, count
            )
        )
        if unresolved.isEmpty():
            return top_channels.select("comment_author", "place", "channel_id", "score")


def _build_ranked_rules(interactions: DataFrame) -> DataFrame:
    """Return association rules as ``channel_id, suggested, score, rank``.

    The score is the smoothed fraction of a channel's co-occurrence votes that go to ``suggested``.
    Each author votes for channel pairs that are 1, 2, 4, 8, ... positions apart in first-comment
    order, so an author with n channels generates only O(n log n) pairs. Each vote is weighted by
    1 / sqrt(n).
    """
    position = F.col("position")
    channel_count = F.col("total_channels")
    exponents = F.explode(
        F.sequence(F.lit(0), F.length(F.bin(channel_count - position)) - 1)
    )
    earlier = interactions.filter(position < channel_count).withColumn(
        "step", exponents
    )
    earlier = earlier.withColumn("position", position + F.pow(2, "step").cast("bigint"))
    later = interactions.select(
        "comment_author", "position", F.col("channel_id").alias("later")
    )
    symmetric_pairs = [
        F.struct(F.col(source).alias("channel_id"), F.col(target).alias("suggested"))
        for source, target in [("channel_id", "later"), ("later", "channel_id")]
    ]
    pair_votes = (
        earlier.join(later, ["comment_author", "position"])
        .select(F.inline(F.array(*symmetric_pairs)), channel_count)
        .groupBy("channel_id", "suggested")
        .agg(F.sum((1 / F.sqrt(channel_count)).cast("decimal(8,7)")).alias("votes"))
        .withColumn("most_first", -F.col("votes"))
    )
    ranked = ordered_scan(
        pair_votes, ["channel_id"], ["most_first", "suggested"], running=["votes"]
    )
    confidence = F.col("votes").cast("double") / (F.col("total_votes") + PRIOR_VOTES)
    return ranked.select(
        "channel_id", "suggested", confidence.alias("score"), position.alias("rank")
    )


def _get_popular_channels(interactions: DataFrame, count: int) -> DataFrame:
    """Return the n + ``count`` most popular channels for each author with n channels.

    This leaves enough candidates for ``count`` recommendations after seen channels are excluded.
    """
    audience_sizes = interactions.groupBy("channel_id").agg(
        (-F.count("*")).alias("largest_first")
    )
    ranked = ordered_scan(audience_sizes, [], ["largest_first", "channel_id"])
    position = F.col("position")
    candidate_ranks = F.sequence(
        F.when(position == 1, position).otherwise(position + count), position + count
    )
    return lookup(
        interactions.select("comment_author", F.explode(candidate_ranks).alias("rank")),
        ranked.select(
            position.alias("rank"),
            "channel_id",
            (1 / (position + 1) - 1).alias("score"),
        ),
        ["rank"],
    )


def _get_top_unseen_channels(
    candidates: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    seen = interactions.select(*_INTERACTION_KEYS, F.lit(None).alias("score"))
    scores = candidates.unionByName(seen).groupBy(_INTERACTION_KEYS)
    scores = scores.agg(
        F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
    )
    order = [F.desc("score"), "channel_id"]
    return top_n_per_group(scores.filter("is_new"), ["comment_author"], order, count)


def _filter_unresolved_interactions(
    interactions: DataFrame,
    rules: DataFrame,
    rank: int,
    top_channels: DataFrame,
    count: int,
) -> DataFrame:
    """Keep interactions whose rule at ``rank`` outscores the author's lowest recommendation."""
    thresholds = top_channels.filter(F.col("place") == count).select(
        "comment_author", F.col("score").alias("bar")
    )
    next_rules = lookup(
        interactions, rules.filter(F.col("rank") == rank), ["channel_id"]
    )
    return (
        lookup(next_rules, thresholds, ["comment_author"])
        .filter("score > bar")
        .select(_INTERACTION_KEYS)
    )
