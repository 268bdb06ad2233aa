"""Tests that each model recovers a known signal from a small dataset that includes edge cases."""

import math
from datetime import datetime

import pytest

from channelhouse.learning import queries
from tests.support import rows, write_tables

OLD = datetime(2022, 6, 1)
NEW = datetime(2023, 8, 2)

# All channels, videos and comments in this module are synthetic test data.


def write_data_dir(folder, channels, **tables):
    """Write a data directory with one playlist per channel, using the channel ID as playlist ID."""
    playlists = [
        {**channel, "playlist_id": channel["channel_id"]} for channel in channels
    ]
    return write_tables(folder, wh_channels=channels, wh_playlists=playlists, **tables)


def test_predicts_views_from_subscribers_and_channel_history(spark, tmp_path):
    channels = [
        {"channel_id": str(n), "subscription_count": 10 * 2 ** (n % 15)}
        for n in range(45)
    ]
    videos = [
        {
            "video_id": f"{n}/{k}",
            "playlist_id": str(n),
            # The last five channels have no history, and channel 7 gets 20x the usual views.
            "published_date": OLD if k and n < 40 else NEW,
            "view_count": channel["subscription_count"] * (100 if n == 7 else 5),
        }
        for n, channel in enumerate(channels)
        for k in range(12)
    ]
    channels.append({"channel_id": "odd", "subscription_count": -1})
    edge_case_fields = {
        "playlist_id": "odd",
        "published_date": NEW,
        "duration_secs": -5,
    }
    videos += [
        {"video_id": str(views), "view_count": views, **edge_case_fields}
        for views in (0, -1, None)
    ]
    result = queries.predict_video_views(
        spark, write_data_dir(tmp_path, channels, wh_videos=videos)
    )
    errors = {
        video_id: abs(actual - predicted)
        for video_id, actual, predicted in rows(result)
    }
    assert math.isfinite(errors.pop("0"))
    assert len(errors) == 40 + 5 * 12 and max(errors.values()) < 0.3


def test_segmentation_recovers_five_well_separated_clusters(spark, tmp_path):
    cluster_centers = [
        (20, 100),
        (20, 10**7),
        (20_000, 100),
        (20_000, 10**7),
        (600, 30_000),
    ]
    channels = [{"channel_id": str(n)} for n in range(51)]
    videos = [
        {
            "video_id": str(n),
            "playlist_id": str(n),
            "duration_secs": duration + n // 10,
            "view_count": views,
            "like_count": 0,
        }
        for n, (duration, views) in enumerate([*cluster_centers * 10, (60, 0)])
    ]
    result = queries.segment_channels(
        spark, write_data_dir(tmp_path, channels, wh_videos=videos)
    )
    segments = rows(result, "channel_id", "segment")
    assert len(segments) == 50 and {segment for _, segment in segments} == set(range(5))
    assert (
        len({(int(channel_id) % 5, segment) for channel_id, segment in segments}) == 5
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path, kinds):
    id_columns = ["channel_id", "playlist_id", "video_id", "comment_id"]
    metric_columns = ["view_count", "like_count", "duration_secs"]
    records = [
        {
            **dict.fromkeys(id_columns, str(n)),
            **dict.fromkeys(metric_columns, 1 + n % kinds),
            "comment_text": f"word{n % kinds}",
        }
        for n in range(2 * kinds)
    ]
    data_dir = write_data_dir(tmp_path, records, wh_videos=records, wh_comments=records)
    assert len(set(rows(queries.segment_channels(spark, data_dir), "segment"))) == kinds
    assert (
        len(set(rows(queries.comment_topics(spark, data_dir), "topic_words"))) == kinds
    )


def test_held_out_channel_in_authors_community_is_recommended_first(spark, tmp_path):
    channel_ids = [f"{community}{n}" for community in "abc" for n in range(3)]
    held_out_by_author = {f"@{n}": channel_ids[n % 9] for n in range(45)}
    interactions = [
        (author, channel_id, NEW if channel_id == held_out else OLD)
        for author, held_out in held_out_by_author.items()
        for channel_id in channel_ids
        if channel_id[0] == held_out[0]
    ]
    interactions += [("@everywhere", channel_id, OLD) for channel_id in channel_ids]
    interactions += [("@nearly", channel_id, OLD) for channel_id in channel_ids[2:]]
    interactions += [("", "a0", OLD), (None, "a0", OLD), ("@undated", "a0", None)]
    columns = ("comment_author", "video_id", "comment_published_date", "comment_id")
    data_dir = write_data_dir(
        tmp_path,
        [{"channel_id": channel_id} for channel_id in channel_ids],
        wh_videos=[
            {"video_id": channel_id, "playlist_id": channel_id}
            for channel_id in channel_ids
        ],
        wh_comments=[
            dict(zip(columns, (*interaction, str(n))))
            for n, interaction in enumerate(interactions)
        ],
    )
    result = rows(queries.recommend_channels(spark, data_dir))
    assert {
        channel_id for author, _, channel_id, _ in result if author == "@nearly"
    } == set(channel_ids[:2])
    top_by_author = {
        author: channel_id for author, rank, channel_id, _ in result if rank == 1
    }
    assert top_by_author == {**held_out_by_author, "@nearly": top_by_author["@nearly"]}
    assert len(result) == 5 * len(held_out_by_author) + 2


def test_suggests_tag_associated_with_keyword(spark, tmp_path):
    tag_by_word = {
        "oven": "Baking ",
        "goal": "football",
        "chord": "guitar",
        "tent": "camping",
    }
    training_videos = [
        {
            "video_name": f"my {word} video",
            "tags": [tag, "vlog", "", None],
            "published_date": OLD,
        }
        for word, tag in tag_by_word.items()
    ]
    records = [
        {"video_id": str(n), **video} for n, video in enumerate(training_videos * 10)
    ]
    records += [
        {
            "video_id": word,
            "video_description": "my " * 9999 + word.upper(),
            "published_date": NEW,
        }
        for word in tag_by_word
    ]
    records += [{"video_id": "blank", "published_date": NEW}, {"video_id": "undated"}]
    result = rows(
        queries.suggest_video_tags(spark, write_tables(tmp_path, lake_videos=records))
    )
    assert len(result) == 3 * 5
    assert {video_id: tag for video_id, rank, tag, _ in result if rank == 1} == {
        **{word: tag.strip().lower() for word, tag in tag_by_word.items()},
        "blank": "vlog",
    }
