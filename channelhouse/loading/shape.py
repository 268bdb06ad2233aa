"""Map lake records to the warehouse schema. Duplicates and orphans are left to key validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import (
    CHANNEL_BATCH_KEY,
    NO_PLAYLIST_SENTINEL,
    PLAYLIST,
    VIDEO,
    Entity,
    Tables,
)
from channelhouse.operators.joins import lookup


def with_unique_sentinel_id(playlists: DataFrame) -> DataFrame:
    """Replace the no-playlist sentinel with a playlist id that is unique per channel.

    The lake's shared sentinel can't be a primary key, and would attribute the videos of one
    channel without playlists to all such channels.
    """
    unique_sentinel_id = F.concat(F.lit(f"{NO_PLAYLIST_SENTINEL}:"), "channel_id")
    playlist_id = F.col("playlist_id")
    return playlists.withColumn(
        "playlist_id",
        F.when(playlist_id == NO_PLAYLIST_SENTINEL, unique_sentinel_id).otherwise(
            playlist_id
        ),
    )


def with_playlist_id(videos: DataFrame, playlists: DataFrame) -> DataFrame:
    """Add to each video the id of its channel's first playlist in the same batch, or null."""
    first_playlists = (
        with_unique_sentinel_id(playlists)
        .groupBy(CHANNEL_BATCH_KEY)
        .agg(F.min_by("playlist_id", "record_id").alias("playlist_id"))
    )
    return lookup(videos, first_playlists, CHANNEL_BATCH_KEY, "left")


def build_load_candidates(lake: Tables, playlists: DataFrame | None = None) -> Tables:
    """Return lake records with all warehouse columns, retaining their storage columns.

    Video playlist ids are looked up in ``playlists``, which defaults to ``lake.playlists``.
    """

    def transform_entity(entity: Entity) -> DataFrame:
        if entity is PLAYLIST:
            return with_unique_sentinel_id(lake.playlists)
        if entity is VIDEO:
            return with_playlist_id(
                lake.videos, lake.playlists if playlists is None else playlists
            )
        return lake[entity]

    return Tables(transform_entity)


def to_warehouse_rows(lake: Tables, entity: Entity) -> DataFrame:
    """Return one row per lake record of an entity, projected to its warehouse columns."""
    return build_load_candidates(lake)[entity].select(entity.warehouse_columns)
