"""Copy-on-write deletes and compaction. Replaced files stay on disk but are unreferenced."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.joins import lookup, filter_by_keys
from channelhouse.sources.store import PARTITION_COLUMNS, Version, part_name

MIN_TIER_BYTES = 2**20


def remove_rows(
    version: Version,
    table: str,
    delete_keys: DataFrame,
    batch_ids: Collection[str] | None = None,
) -> None:
    """Delete the rows of a table that match ``delete_keys``, a DataFrame of key columns.

    Only files containing matches are rewritten. ``batch_ids`` limits the scan for those files.
    """
    if not version.writes.get(table):
        return
    columns = dict(delete_keys.dtypes) | (
        {} if batch_ids is None else {"batch_id": "string"}
    )
    stored_keys = version.read(
        table, _to_ddl_schema({**columns, "stored_in": "string"})
    )
    if batch_ids is not None:
        stored_keys = stored_keys.filter(F.col("batch_id").isin(*batch_ids))
    matches = (
        filter_by_keys(stored_keys, delete_keys)
        .select("stored_in")
        .distinct()
        .collect()
    )
    affected_files = {part_name(row.stored_in) for row in matches}
    if not affected_files:
        return
    for write_id in {name.partition("/")[0] for name in affected_files} & set(
        version.writes[table]
    ):
        version.retire(table, [write_id])
        version.writes[table] += version.store.files_of(table, write_id)
    version.retire(table, affected_files)
    df = _read_with_merged_schema(version, table, affected_files)
    version.append(
        table, lookup(df, delete_keys.distinct(), delete_keys.columns, "left_anti")
    )


def compact_writes(
    version: Version,
    table: str,
    fanout: int = 16,
    merge_fn: Callable[[DataFrame, bool], DataFrame] = lambda df, is_whole_table: df,
) -> None:
    """Compact each size tier with at least ``fanout`` writes into one, applying ``merge_fn``.

    A stream adds one write per micro-batch, and every reader must list every write. Writes in a
    tier are within a factor of ``fanout`` in size, so both the number of writes and the write
    amplification grow only logarithmically with table size.
    """
    parts, tiers = version.parts_by_write(table), {}
    for write_id in parts if len(parts) >= fanout else []:
        relative_size = max(version.store.bytes_of(table, write_id) / MIN_TIER_BYTES, 1)
        tiers.setdefault(math.floor(math.log(relative_size, fanout)), []).append(
            write_id
        )
    for write_ids in tiers.values():
        if len(write_ids) >= fanout:
            tier_parts = [part for write_id in write_ids for part in parts[write_id]]
            version.retire(table, tier_parts)
            if (df := _read_with_merged_schema(version, table, tier_parts)) is not None:
                version.append(table, merge_fn(df, len(write_ids) == len(parts)))


def _read_with_merged_schema(
    version: Version, table: str, writes: Collection[str]
) -> DataFrame | None:
    """Read the given writes with their schemas merged, or return None if they have no files."""
    files = version.read(table, "stored_in string", writes).inputFiles()
    if not files:
        return None
    reader = version.store.spark.read.options(
        mergeSchema=True, recursiveFileLookup=True
    )
    columns = dict(reader.parquet(*version.folders(table, writes)).dtypes)
    file_path = part_name(files[0])
    columns |= {
        name: dtype
        for name, dtype in PARTITION_COLUMNS.items()
        if f"/{name}=" in file_path
    }
    return version.read(table, _to_ddl_schema(columns), writes)


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
