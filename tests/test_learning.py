"""Tests for the ML models: holdout accuracy, recovery of synthetic patterns and edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelhouse.analytics.sql import CHANNEL_COMMENTS, VIDEO_TAGS
from channelhouse.learning import queries
from channelhouse.learning.recommendations import recommend_channels
from channelhouse.learning.tagging import suggest_tags
from channelhouse.learning.topics import comment_topics
from channelhouse.learning.views import predict_views
from channelhouse.loading.sql import latest
from channelhouse.model import Tables
from channelhouse.reports.sql import CHANNEL_VIDEOS_CTE
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{samples}/{request.param}"


@pytest.fixture
def has_signal(data_dir, awkward_dir):
    """Return False for the edge-case dataset: it is pure noise, so only output shape is checked."""
    return data_dir != awkward_dir


def collect_ranked_recommendations(df):
    """Return the set of recommended items for each key.

    Assert that ranks are consecutive from 1, items are unique, and scores are finite and descending.
    """
    entries_by_key = defaultdict(list)
    for key, rank, item, score in sorted(rows(df)):
        entries_by_key[key].append((rank, item, score))
    for entries in entries_by_key.values():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        key: {entry[1] for entry in entries} for key, entries in entries_by_key.items()
    }


def sort_by_frequency(sets):
    counts = Counter(member for members in sets for member in members)
    return sorted(counts, key=lambda member: (-counts[member], member))


def test_view_predictions_beat_mean_baseline(spark, data_dir, has_signal):
    _, videos = run_sql(
        data_dir,
        f"""WITH {CHANNEL_VIDEOS_CTE}
        SELECT video_id, ln(1 + view_count::DOUBLE), published_date < '2023-01-01' AS is_old
        FROM channel_videos WHERE view_count >= 0 AND is_old IS NOT NULL""",
    )
    result = rows(queries.predict_video_views(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in videos if not row[2]]
    )
    actual, predicted = np.array([row[1:] for row in result]).T
    assert np.isfinite(predicted).all()
    if has_signal:
        train_mean = np.mean(
            [log_views for _, log_views, is_train in videos if is_train]
        )
        assert np.linalg.norm(actual - predicted) <= 0.6 * np.linalg.norm(
            actual - train_mean
        )


def test_view_predictions_do_not_leak_holdout_counts(spark, sample_dir):
    tables = read_warehouse_tables(spark, sample_dir)
    is_holdout = F.year("published_date") >= 2023
    count_columns = [name for name in tables.videos.columns if name.endswith("_count")]
    masked_tables = Tables.of(
        channels=tables.channels.withColumn("channel_views", F.lit(0)),
        playlists=tables.playlists,
        videos=tables.videos.withColumns(
            {c: F.col(c) * (~is_holdout).cast("int") for c in count_columns}
        ),
    )
    assert_same_rows(
        *(
            rows(predict_views(t), "video_id", "predicted_log_views")
            for t in (masked_tables, tables)
        )
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir, has_signal):
    _, expected_features = run_sql(
        data_dir,
        f"""WITH {CHANNEL_VIDEOS_CTE}
        SELECT channel_id, ln(1 + avg(duration_secs)), ln(1 + avg(view_count)),
               sum(like_count) / sum(view_count)
        FROM channel_videos WHERE view_count > 0 AND duration_secs >= 0 AND like_count >= 0
        GROUP BY ALL""",
    )
    result = rows(queries.segment_channels(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected_features)
    points, segments = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    assert set(segments) <= set(range(5))
    if has_signal:
        points = (points - points.mean(0)) / points.std(0)
        centroids = np.array(
            [points[segments == segment].mean(0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert (distances.argmin(1) == segments).mean() >= 0.97
        assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, has_signal
):
    _, interactions = run_sql(
        data_dir,
        f"""WITH {CHANNEL_COMMENTS}
        SELECT comment_author, channel_id, min(comment_published_date) < '2023-07-01'
        FROM channel_comments WHERE comment_author <> '' AND comment_published_date IS NOT NULL
        GROUP BY ALL""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for author, channel_id, is_train in interactions:
        (train if is_train else holdout)[author].add(channel_id)
    popular = sort_by_frequency(train.values())
    candidates = set(popular)
    recommendations = collect_ranked_recommendations(
        queries.recommend_channels(spark, data_dir)
    )
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for author, seen in train.items():
        recommended = recommendations.get(author, set())
        assert recommended <= candidates and not recommended & seen
        assert len(recommended) == min(5, len(candidates) - len(seen))
        unseen = [
            channel_id
            for channel_id in popular[: len(seen) + 5]
            if channel_id not in seen
        ]
        hits += bool(holdout[author] & recommended)
        baseline_hits += bool(holdout[author] & set(unseen[:5]))
    if has_signal:
        assert hits >= 4 * baseline_hits > 0


def test_suggested_tags_beat_most_frequent_baseline(spark, data_dir, has_signal):
    _, videos = run_sql(
        data_dir,
        f"""WITH {VIDEO_TAGS}
        SELECT video_id, published_date < '2023-01-01' AS is_old, list_distinct(list(tag))
        FROM {latest("lake_videos", "video_id")} LEFT JOIN video_tags USING (video_id)
        WHERE is_old IS NOT NULL GROUP BY ALL""",
    )
    tags_by_frequency = sort_by_frequency(
        tags for _, is_train, tags in videos if is_train
    )
    holdout = {
        video_id: set(tags) for video_id, is_train, tags in videos if not is_train
    }
    suggestions = collect_ranked_recommendations(
        queries.suggest_video_tags(spark, data_dir)
    )
    train_tags = set(tags_by_frequency)
    assert suggestions.keys() == holdout.keys()
    assert all(len(tags) == 3 and tags <= train_tags for tags in suggestions.values())
    if has_signal:
        hits = sum(
            bool(tags & suggestions[video_id]) for video_id, tags in holdout.items()
        )
        assert hits >= 2.5 * sum(
            bool(tags & set(tags_by_frequency[:3])) for tags in holdout.values()
        )


def build_tables_from_comments(comments):
    """Build warehouse tables from comments, with one playlist and one channel per video."""
    parents = comments.select("video_id").distinct()
    parents = parents.withColumns(
        dict.fromkeys(["playlist_id", "channel_id", "channel_name"], F.col("video_id"))
    )
    videos = parents.select("video_id", "playlist_id")
    return Tables.of(
        channels=parents, playlists=parents, videos=videos, comments=comments
    )


def test_recommendations_recover_large_channel_communities(spark):
    """Each of 60,000 authors has ten training comments and one holdout in a 200-channel community."""
    comments = spark.range(660_000).selectExpr(
        "string(id) AS comment_id",
        "string(id div 11) AS comment_author",
        "string(id div 11 % 10 * 200 + pmod(xxhash64(id), 200)) AS video_id",
        "make_timestamp_ntz(if(id % 11 < 10, 2022, 2024), 1, int(id % 11) + 1, 0, 0, 0)"
        " AS comment_published_date",
    )
    holdout_df = comments.filter(F.year("comment_published_date") == 2024)
    interactions = holdout_df.select(
        "comment_author", F.col("video_id").alias("channel_id")
    )
    hits = (
        recommend_channels(build_tables_from_comments(comments))
        .join(interactions, interactions.columns)
        .count()
    )
    # Each of the popularity baseline's five channels is in the author's community 10% of the time.
    assert hits > 8 * 60_000 * 5 / 2000


def test_recommendations_use_lower_ranked_rules_when_top_channels_are_seen(spark):
    """Author "all" has already commented on every channel in the top 100 rules for "hub"."""
    interactions = [
        (f"fan {n} {suffix}", c)
        for n in range(100)
        for suffix in "ab"
        for c in ("hub", f"c{n}")
    ]
    interactions += [
        ("one", "hub"),
        ("one", "rare"),
        *((f"loner {n}", "popular") for n in range(9)),
    ]
    interactions += [
        ("all", channel) for channel in ("hub", *(f"c{n}" for n in range(100)))
    ]
    comments = spark.createDataFrame(
        interactions, "comment_author string, video_id string"
    ).withColumns(
        {
            "comment_id": F.lit(""),
            "comment_published_date": F.expr("timestamp_ntz '2022-01-01'"),
        }
    )
    recommendations = recommend_channels(
        build_tables_from_comments(comments), count=1
    ).filter("comment_author = 'all'")
    assert rows(recommendations, "channel_id") == [("rare",)]


def test_suggested_tags_beat_baseline_with_300_tags_per_title_word(spark, empty_dir):
    videos = spark.range(40_000).selectExpr(
        "string(id) AS video_id",
        "concat('word', id % 20) AS video_name",
        "transform(array(0, 1, 2), n -> concat(id % 20, '/', pmod(xxhash64(id, n), 300))) AS tags",
        "make_timestamp_ntz(if(id < 20000, 2022, 2023), 1, 1, 0, 0, 0) AS published_date",
    )
    records = read_lake_tables(spark, empty_dir).videos.unionByName(
        videos, allowMissingColumns=True
    )
    hits = (
        suggest_tags(records)
        .join(videos, "video_id")
        .filter("array_contains(tags, tag)")
    )
    # Baseline: the top 3 of the 6,000 tags match one of a video's 3 at a rate of about 9 / 6000.
    assert hits.select("video_id").distinct().count() > 10 * 20_000 * 9 / 6000


def test_topic_model_recovers_synthetic_topics_including_rare_ones(spark):
    rng = random.Random(0)
    topic_words = [
        [f"{topic}{n}" for n in range(12)] for topic in ("cook", "game", "trip", "knit")
    ]
    # Synthetic comments: a stop word, then words from the channel's topic. The fourth topic is rare.
    texts = [
        (str(channel), " ".join(["the", *rng.choices(topic_words[channel % 4], k=5)]))
        for channel in range(80)
        for _ in range(2 if channel % 4 == 3 else 12)
    ]
    # Add over 20,000 words, each with a higher document frequency than any topic word.
    texts += [
        (f"wordy {n}", " ".join(f"w{word}" for word in range(21_000)))
        for n in range(22)
    ]
    texts += [("mute", None), ("mute", "🙂"), ("vague", "the")]
    comments = spark.createDataFrame(texts, "video_id string, comment_text string")
    topic_shares = defaultdict(dict)
    tables = build_tables_from_comments(comments.withColumn("comment_id", F.lit("")))
    for channel_id, _, words, share, _ in rows(comment_topics(tables, topics=5)):
        topic_shares[channel_id][words] = share
    assert (
        "mute" not in topic_shares
        and len({words for shares in topic_shares.values() for words in shares}) == 5
    )
    for i in range(80):
        shares = topic_shares[str(i)]
        dominant_topic = max(shares, key=shares.get)
        assert sum(shares.values()) == pytest.approx(1) and shares[dominant_topic] > 0.8
        assert set(dominant_topic.split(", ")) <= set(topic_words[i % 4])
