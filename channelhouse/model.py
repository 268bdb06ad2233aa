"""The four entities, their lake and warehouse schemas, and the keys that relate them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder playlist id stored in the lake for a channel without playlists.
NO_PLAYLIST_SENTINEL = "No Playlist Found"

REQUEST_SCHEMA = "batch_id string, channel_id string"
REQUEST_KEY = ["batch_id", "channel_id"]

RESPONSE_SCHEMA = (
    "batch_id string, endpoint string, request_key string, page_no int, body string, "
    "fetched_at timestamp_ntz"
)
RETRY_SCHEMA = f"{RESPONSE_SCHEMA}, attempt int"
CALL_COLUMNS = ["batch_id", "endpoint", "request_key", "page_no"]

# Join and grouping keys list their most selective column first, because Spark sorts by a
# prefix of the first column and compares whole rows only when the prefixes tie.
CALL_KEY = ["request_key", "batch_id", "endpoint", "page_no"]
CHANNEL_BATCH_KEY = ["channel_id", "batch_id"]
VIDEO_BATCH_KEY = ["video_id", "batch_id"]

STORAGE_SCHEMA = "record_id bigint, batch_id string, harvested_at timestamp_ntz"

_CHANNEL_FIELDS = (
    "channel_id string, channel_name string, subscription_count bigint, channel_views bigint, "
    "channel_description string, channel_status string"
)
_PLAYLIST_FIELDS = "playlist_id string, channel_id string, playlist_name string"
_VIDEO_VALUE_FIELDS = (
    "video_name string, video_description string, published_date timestamp_ntz, "
    "view_count bigint, like_count bigint, dislike_count bigint, favorite_count bigint, "
    "comment_count bigint, duration_secs bigint, thumbnail string, caption_status string"
)
_COMMENT_FIELDS = (
    "comment_id string, video_id string, comment_text string, comment_author string, "
    "comment_published_date timestamp_ntz"
)


def column_names(schema: str) -> list[str]:
    """The column names of a flat DDL schema such as ``"id string, tags array<string>"``."""
    return [field.split()[0] for field in schema.split(", ")]


@dataclass(frozen=True)
class Entity:
    """A record type. A child's foreign key column has the same name as its parent's primary key."""

    name: str
    title_column: str
    lake_fields: str
    warehouse_fields: str
    parent: Entity | None = None

    @property
    def table(self) -> str:
        return f"{self.name}s"

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def lake_schema(self) -> str:
        return f"{STORAGE_SCHEMA}, {self.lake_fields}"

    @property
    def warehouse_schema(self) -> str:
        return f"{self.warehouse_fields}, batch_id string"

    @property
    def lake_columns(self) -> list[str]:
        return column_names(self.lake_schema)

    @property
    def warehouse_columns(self) -> list[str]:
        return column_names(self.warehouse_schema)

    @property
    def value_columns(self) -> list[str]:
        """The columns, excluding the primary key, copied unchanged from lake to warehouse."""
        lake_field_names = column_names(self.lake_fields)
        return [
            name
            for name in column_names(self.warehouse_fields)[1:]
            if name in lake_field_names
        ]


CHANNEL = Entity(
    name="channel",
    title_column="channel_name",
    lake_fields=f"{_CHANNEL_FIELDS}, playlist_id string",
    warehouse_fields=_CHANNEL_FIELDS,
)
PLAYLIST = Entity(
    name="playlist",
    title_column="playlist_name",
    lake_fields=_PLAYLIST_FIELDS,
    warehouse_fields=_PLAYLIST_FIELDS,
    parent=CHANNEL,
)
VIDEO = Entity(
    name="video",
    title_column="video_name",
    lake_fields=f"video_id string, channel_id string, {_VIDEO_VALUE_FIELDS}, tags array<string>",
    warehouse_fields=f"video_id string, playlist_id string, {_VIDEO_VALUE_FIELDS}",
    parent=PLAYLIST,
)
COMMENT = Entity(
    name="comment",
    title_column="comment_text",
    lake_fields=_COMMENT_FIELDS,
    warehouse_fields=_COMMENT_FIELDS,
    parent=VIDEO,
)

# In dependency order: parents come before their children.
ENTITIES = (CHANNEL, PLAYLIST, VIDEO, COMMENT)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Collect the sorted distinct batch ids. There is one per run, regardless of data size."""
    return sorted(row.batch_id for row in df.select("batch_id").distinct().collect())


class Tables:
    """One lake or warehouse DataFrame per entity, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[Entity], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        """Wrap DataFrames given as ``channels=``, ``playlists=``, ``videos=`` and ``comments=``."""
        return cls(lambda entity: dfs[entity.table])

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open_table(entity)

    @property
    def channels(self) -> DataFrame:
        return self[CHANNEL]

    @property
    def playlists(self) -> DataFrame:
        return self[PLAYLIST]

    @property
    def videos(self) -> DataFrame:
        return self[VIDEO]

    @property
    def comments(self) -> DataFrame:
        return self[COMMENT]

    def in_batches(self, batch_ids: Collection[str]) -> Tables:
        """Return the tables filtered to the given batches."""
        return Tables(
            lambda entity: self[entity].filter(F.col("batch_id").isin(*batch_ids))
        )

    def inventory(self, video_parent: str = PLAYLIST.key) -> DataFrame:
        """Union all rows of the four tables as ``entity, id, parent_id, name, batch_id``."""
        parent_id_cols = {
            CHANNEL: F.lit(None).cast("string"),
            PLAYLIST: F.col(CHANNEL.key),
            VIDEO: F.col(video_parent),
            COMMENT: F.col(VIDEO.key),
        }
        return union_all(
            self[entity].select(
                F.lit(entity.name).alias("entity"),
                F.col(entity.key).alias("id"),
                parent_id_cols[entity].alias("parent_id"),
                F.col(entity.title_column).alias("name"),
                "batch_id",
            )
            for entity in ENTITIES
        )
