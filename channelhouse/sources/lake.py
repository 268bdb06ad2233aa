"""The data lake: four append-only datasets of harvested snapshots, with no key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import ENTITIES, Entity, Tables, column_names, union_all
from channelhouse.sources.store import Store, Version, find_pending_batches

QUARANTINE_SCHEMA = (
    "batch_id string, entity string, channel_id string, video_id string, comment_id string, "
    "pos int, reject_reason string"
)
REQUEST_LOG_SCHEMA = (
    "batch_id string, channel_id string, stored boolean, video_records bigint, "
    "comment_records bigint, reject_reason string"
)

_NEXT_RECORD_ID_KEY = "next_record_id"


class Lake(Store):
    """A lake directory. A channel harvested in two batches is stored once per batch."""

    def current(self) -> Version:
        """Return the latest committed version, with all four datasets defined even if empty."""
        version = super().current()
        version.create_tables({entity.table: entity.lake_schema for entity in ENTITIES})
        return version

    def tables(self, after_commit: int = 0) -> Tables:
        """Return the four current datasets, with ``record_id``, ``batch_id`` and ``harvested_at``.

        If ``after_commit`` is given, return only the records added by later commits.
        """
        version = self.current()

        def read_entity(entity: Entity) -> DataFrame:
            df = version.read(entity.table, f"{entity.lake_schema}, commit_no int")
            df = df.filter(F.col("commit_no") > after_commit) if after_commit else df
            return df.drop("commit_no")

        return Tables(read_entity)

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        """Read one dataset, optionally filtered to a batch, without storage metadata columns."""
        tables = (
            self.tables() if batch_id is None else self.tables().in_batches([batch_id])
        )
        return tables[entity].select(column_names(entity.lake_fields))

    def inventory(self, after_commit: int = 0) -> DataFrame:
        """Return every record as ``batch_id, entity, id, parent_id, name``.

        In the lake, a video's parent is its channel; it is linked to a playlist at load time.
        """
        df = self.tables(after_commit).inventory(video_parent="channel_id")
        return df.select("batch_id", "entity", "id", "parent_id", "name")

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined requests, videos and comments, with reject reasons."""
        return self.current().read("quarantine", QUARANTINE_SCHEMA)

    def request_log(self) -> DataFrame:
        """Return the stored record counts or the reject reason for each harvested request."""
        return self.current().read("request_log", REQUEST_LOG_SCHEMA)

    def append(self, records: Tables, commit_per_batch: bool = True) -> list[str]:
        """Append prebuilt records, committing per batch or once, and return the batch ids written.

        Records whose ``record_id`` already exists in their batch are skipped.
        """
        version = self.current()
        keys = union_all(
            records[entity].select("batch_id", "record_id") for entity in ENTITIES
        )
        pending = find_pending_batches(keys, version.inputs)
        commits = (
            [[batch_id] for batch_id in pending]
            if commit_per_batch
            else [list(pending)]
        )
        for batch_ids in filter(None, commits):
            incoming, existing = records.in_batches(
                batch_ids
            ), self.tables().in_batches(batch_ids)
            new = {
                entity: incoming[entity].select(entity.lake_columns)
                for entity in ENTITIES
            }
            if not version.batches.keys().isdisjoint(batch_ids):
                new = {
                    e: df.join(existing[e], "record_id", "left_anti")
                    for e, df in new.items()
                }
            write_records(version, {entity.table: df for entity, df in new.items()})
            version.inputs.update(
                {batch_id: pending[batch_id] for batch_id in batch_ids}
            )
            version.commit(batch_ids)
        return list(pending)


def next_record_id(version: Version) -> int:
    """Return the next available ``record_id``, which is greater than any in the lake."""
    return version.counters.get(_NEXT_RECORD_ID_KEY, 0)


def reserve_record_ids(version: Version, upper_bound: int) -> None:
    """Reserve all record ids below ``upper_bound`` so that later writes don't use them."""
    version.counters[_NEXT_RECORD_ID_KEY] = max(next_record_id(version), upper_bound)


def write_records(
    version: Version, tables: Mapping[str, DataFrame], ids_reserved: bool = False
) -> None:
    """Append to lake datasets and logs, and advance ``next_record_id`` past the new records.

    Each row is tagged with its ``commit_no`` so that downstream consumers can read incrementally.
    Set ``ids_reserved`` if the ids are already reserved, to skip reading back the maximum id.
    """
    commit_no = F.lit(version.number + 1)
    tagged_tables = {
        name: df.withColumn("commit_no", commit_no) for name, df in tables.items()
    }
    write_ids = version.append_all(tagged_tables)
    if ids_reserved:
        return
    new_ids = union_all(
        version.read(entity.table, "record_id bigint", [write_ids[entity.table]])
        for entity in ENTITIES
        if entity.table in write_ids
    )
    max_id = new_ids.agg(F.max("record_id")).first()[0]
    if max_id is not None:
        reserve_record_ids(version, max_id + 1)
