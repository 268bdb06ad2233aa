"""Join warehouse tables along their foreign keys: comment > video > playlist > channel.

Rows with a null or unmatched foreign key are dropped. All four tables grow with the number of
channels, so no broadcast hints are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import Tables
from channelhouse.operators.joins import lookup, salted_lookup


def playlist_channels(warehouse: Tables, *channel_columns: str) -> DataFrame:
    """Return ``playlist_id, channel_id, channel_name`` and any extra ``channel_columns``."""
    channels_df = warehouse.channels.select(
        "channel_id", "channel_name", *channel_columns
    )
    return lookup(
        warehouse.playlists.select("playlist_id", "channel_id"),
        channels_df,
        ["channel_id"],
    )


def with_channel(df: DataFrame, warehouse: Tables) -> DataFrame:
    """Add ``channel_id`` and ``channel_name`` by joining on ``playlist_id``.

    A plain join works for both kinds of input. Rows aggregated by playlist keep their partitioning.
    Video-level rows come directly from a shuffle, so adaptive query execution can split skewed
    partitions caused by large playlists.
    """
    return df.join(playlist_channels(warehouse), "playlist_id")


def channel_videos(warehouse: Tables) -> DataFrame:
    """Return videos that have a matching channel, with ``channel_id`` and ``channel_name``."""
    return with_channel(warehouse.videos, warehouse)


def video_channels(warehouse: Tables) -> DataFrame:
    """Return ``video_id, channel_id`` for videos that have a matching channel."""
    return channel_videos(warehouse).select("video_id", "channel_id")


def channel_comments(warehouse: Tables) -> DataFrame:
    """Return comments that have a matching channel, with ``channel_id``."""
    comments_df = warehouse.comments.filter(F.isnotnull("video_id"))
    return salted_lookup(
        comments_df, video_channels(warehouse), "video_id", spread_by="comment_id"
    )
