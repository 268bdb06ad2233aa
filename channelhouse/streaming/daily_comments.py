"""Count comments and distinct commenters per channel and day from a stream of comments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.text import known_author
from channelhouse.model import Tables, union_all
from channelhouse.operators.joins import prefilter_by_keys, salted_lookup
from channelhouse.reports.links import video_channels
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import Store, Version
from channelhouse.streaming.keyed_table import KeyedTable, quarter_number
from channelhouse.streaming.runner import start_stream

DAILY_COMMENTS = KeyedTable(
    "daily_comments",
    "channel_id string, comment_day date, comment_total bigint, commenters bigint",
    keys=("channel_id", "comment_day"),
    section=lambda: quarter_number("comment_day"),
)
_COUNTED_AUTHORS = KeyedTable(
    "counted_authors",
    "channel_id string, comment_day date, author string",
    keys=(*DAILY_COMMENTS.keys, "author"),
    section=DAILY_COMMENTS.section,
)


def start_daily_comments(
    comments: DataFrame,
    warehouse: Callable[[], Tables],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_COMMENTS``, looking up each comment's channel in the warehouse.

    ``warehouse`` (e.g. ``Warehouse(...).tables``) is called for every micro-batch to pick up videos
    loaded while the stream is running. Authors already counted are stored as table rows rather than
    as a set per day, so a day with millions of commenters is distributed across all tasks.
    """
    daily_key = list(DAILY_COMMENTS.keys)
    author_key = list(_COUNTED_AUTHORS.keys)

    def update_daily_counts(micro_batch: DataFrame, version: Version) -> None:
        channel_lookup = _lookup_video_channels(
            micro_batch.select("video_id"), warehouse()
        )
        joined = salted_lookup(
            micro_batch, channel_lookup, "video_id", spread_by="comment_id"
        )
        author_counts = checkpoint(
            joined.groupBy(author_key).agg(F.count("*").alias("comment_total"))
        )

        authors = author_counts.select(author_key).dropna()
        seen_authors = _COUNTED_AUTHORS.read(version, among=authors)
        new_authors = checkpoint(authors.join(seen_authors, author_key, "left_anti"))
        _COUNTED_AUTHORS.upsert(version, new_authors)
        deltas = union_all(
            [author_counts, new_authors.withColumn("commenters", F.lit(1))]
        )
        totals = DAILY_COMMENTS.plus(
            version, deltas.drop("author").fillna(0), author_counts.select(daily_key)
        )
        DAILY_COMMENTS.upsert(version, totals)

    dated_comments = comments.filter(F.isnotnull("comment_published_date")).select(
        "comment_id",
        "video_id",
        F.col("comment_published_date").cast("date").alias("comment_day"),
        known_author().alias("author"),
    )
    return start_stream(
        dated_comments, store, "daily_comments", update_daily_counts, every
    )


def _lookup_video_channels(video_ids: DataFrame, warehouse: Tables) -> DataFrame:
    """Return ``video_id, channel_id`` for at least these videos, prefiltering each joined table."""
    videos = checkpoint(
        prefilter_by_keys(warehouse.videos.select("video_id", "playlist_id"), video_ids)
    )
    playlists = prefilter_by_keys(warehouse.playlists, videos.select("playlist_id"))
    channels = prefilter_by_keys(warehouse.channels, playlists.select("channel_id"))
    return video_channels(
        Tables.of(videos=videos, playlists=playlists, channels=channels)
    )
