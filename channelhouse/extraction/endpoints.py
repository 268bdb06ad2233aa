"""Item schemas of the API endpoints and their mappings to record columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from channelhouse.functions.normalize import parse_counter, parse_duration, parse_time
from channelhouse.model import NO_PLAYLIST_SENTINEL

# Default harvest limits: videos per channel and comment threads per video.
MAX_VIDEOS = 50
MAX_COMMENTS = 10


@dataclass(frozen=True)
class Field:
    """A mapping from an item's JSON field to a record column.

    ``if_absent`` is the default when an item lacks an optional field. ``if_empty`` is the default
    when the call succeeds but returns no items, as it does for an unknown channel.
    """

    column: str
    path: str
    parse: Callable[[Column], Column] | None = None
    required: bool = True
    if_absent: object = None
    if_empty: object = None
    json_type: DataType = StringType()

    def raw(self) -> Column:
        """Return the raw value from the ``item`` column, or null if the field is absent."""
        return F.col(f"item.{self.path}")

    def value(self) -> Column:
        """Return the typed value, or null if the field is malformed or absent with no default."""
        raw = self.raw()
        value = self.parse(raw) if self.parse else raw
        if self.if_absent is None:
            return value
        return F.when(raw.isNull(), F.lit(self.if_absent)).otherwise(value)


def _counter_field(column: str, json_key: str, **defaults: int) -> Field:
    return Field(
        column, f"statistics.{json_key}", parse_counter, required=False, **defaults
    )


@dataclass(frozen=True, eq=False)
class Endpoint:
    """An API endpoint, its request key column and the fields extracted from its items."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def item_type(self) -> StructType:
        """The declared schema of an item. Undeclared fields are skipped during parsing."""
        schema = StructType()
        for field in self.fields:
            *parents, leaf = field.path.split(".")
            struct = schema
            for parent in parents:
                if parent not in struct.names:
                    struct.add(parent, StructType())
                struct = struct[parent].dataType
            struct.add(leaf, field.json_type)
        return schema

    def parsed_by(self, parser: Callable[[Column], Column]) -> Endpoint:
        """Return a copy of the endpoint with only the fields that use ``parser``."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.parse is parser)
        )


# API endpoint names and JSON field paths, mapped to record columns.
CHANNELS = Endpoint(
    "channels",
    "channel_id",
    (
        Field("channel_name", "snippet.title", if_empty=""),
        _counter_field("subscription_count", "subscriberCount", if_empty=0),
        _counter_field("channel_views", "viewCount", if_empty=0),
        Field("channel_description", "snippet.description", if_empty=""),
        Field("channel_status", "status.privacyStatus", required=False, if_empty=""),
    ),
)
PLAYLISTS = Endpoint(
    "playlists",
    "channel_id",
    (
        Field("playlist_id", "id", if_empty=NO_PLAYLIST_SENTINEL),
        Field("playlist_name", "snippet.title", if_empty=""),
    ),
)
SEARCH = Endpoint(
    "search", "channel_id", (Field("video_id", "id.videoId", required=False),)
)
VIDEOS = Endpoint(
    "videos",
    "video_id",
    (
        Field("video_name", "snippet.title"),
        Field("video_description", "snippet.localized.description"),
        Field("published_date", "snippet.publishedAt", parse_time),
        _counter_field("view_count", "viewCount", if_absent=0),
        _counter_field("like_count", "likeCount", if_absent=0),
        _counter_field("dislike_count", "dislikeCount", if_absent=0),
        _counter_field("favorite_count", "favoriteCount"),
        _counter_field("comment_count", "commentCount"),
        Field("duration_secs", "contentDetails.duration", parse_duration),
        Field("thumbnail", "snippet.thumbnails.default.url"),
        Field("caption_status", "contentDetails.caption"),
        Field(
            "tags",
            "snippet.tags",
            required=False,
            if_absent=[],
            json_type=ArrayType(StringType()),
        ),
    ),
)
COMMENT_THREADS = Endpoint(
    "commentThreads",
    "video_id",
    (
        Field("comment_id", "id"),
        Field("comment_text", "snippet.topLevelComment.snippet.textDisplay"),
        Field("comment_author", "snippet.topLevelComment.snippet.authorDisplayName"),
        Field(
            "comment_published_date",
            "snippet.topLevelComment.snippet.publishedAt",
            parse_time,
        ),
    ),
)
