"""The warehouse: four tables with unique keys, linked by foreign keys.

Comments reference videos, videos reference playlists, and playlists reference channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from channelhouse.model import ENTITIES, Entity, Tables
from channelhouse.sources.store import Store, Version

QUARANTINE_SCHEMA = (
    "batch_id string, entity string, record_id bigint, id string, reason string"
)
LOAD_LOG_SCHEMA = "batch_id string, entity string, record_id bigint, id string, channel_id string, outcome string"
UNKNOWN_CHANNEL_SCHEMA = "channel_id string, reason string"
VIOLATION_SCHEMA = (
    "batch_id string, entity string, id string, key_violations bigint, orphans bigint"
)
BATCH_LOG_SCHEMA = "batch_id string, key_violations bigint, orphans bigint, loaded boolean, rows_loaded bigint"
CHANNEL_LOG_SCHEMA = (
    "batch_id string, channel_id string, loaded boolean, videos_loaded bigint, "
    "comments_loaded bigint, reason string"
)

_SCHEMAS = {entity.table: entity.warehouse_schema for entity in ENTITIES}


class Warehouse(Store):
    """A warehouse directory. Parquet has no constraints, so the load job enforces the keys."""

    def current(self) -> Version:
        """Return the latest committed version, with all four tables defined even if empty."""
        version = super().current()
        version.create_tables(_SCHEMAS)
        return version

    def create(self) -> None:
        """Create the four empty tables if they don't exist."""
        version = super().current()
        if version.create_tables(_SCHEMAS):
            version.commit()

    def restore(self, tables: Tables, entities: Sequence[Entity] = ENTITIES) -> None:
        """Populate an empty warehouse with a copy of existing warehouse tables."""
        version = self.current()
        if any(version.writes.values()):
            raise ValueError(f"{self.root} is not empty")
        version.append_all(
            {e.table: tables[e].select(e.warehouse_columns) for e in entities}
        )
        version.commit()

    def tables(self) -> Tables:
        """Return a snapshot of the four tables that is unaffected by later commits."""
        return read_version_tables(self.current())

    def register_views(self) -> None:
        """Register channels, playlists, videos and comments as temp views for ``spark.sql``."""
        tables = self.tables()
        for entity in ENTITIES:
            tables[entity].createOrReplaceTempView(entity.table)

    def quarantine(self) -> DataFrame:
        """Return the lake records quarantined during loads, by ``record_id``, with reasons."""
        return self.current().read("quarantine", QUARANTINE_SCHEMA)

    def load_log(self) -> DataFrame:
        """Return the lake records that were ``loaded`` or ``skipped``.

        For per-channel loads, ``channel_id`` identifies the channel that a record belongs to.
        """
        return self.current().read("load_log", LOAD_LOG_SCHEMA)

    def unknown_channels(self) -> DataFrame:
        """Return the ids that had no channel record in the last load of selected channels."""
        return self.current().read("unknown_channels", UNKNOWN_CHANNEL_SCHEMA)

    def violations(self) -> DataFrame:
        """Return the ids whose key violations or orphans caused a whole batch to be rejected."""
        return self.current().read("violations", VIOLATION_SCHEMA)

    def batch_log(self) -> DataFrame:
        """Return the outcome of each batch that was loaded or rejected as a whole."""
        return self.current().read("batch_log", BATCH_LOG_SCHEMA)

    def channel_log(self) -> DataFrame:
        """Return the outcome for each channel in the batches that were loaded per channel."""
        return self.current().read("channel_log", CHANNEL_LOG_SCHEMA)


def read_version_tables(version: Version) -> Tables:
    """Return a snapshot of the four warehouse tables in ``version`` at the time of the call."""
    writes = {entity: list(version.writes.get(entity.table, [])) for entity in ENTITIES}
    return Tables(lambda e: version.read(e.table, e.warehouse_schema, writes[e]))
