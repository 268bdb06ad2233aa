"""Keep the earliest record for each key of a warehouse table, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import Entity, collect_batch_ids
from channelhouse.operators.groups import first_per_group
from channelhouse.operators.joins import prefilter_by_keys
from channelhouse.sources.rewrite import remove_rows
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import Version

# Sort fields stored with streamed rows to rank them against later arrivals. Null in batch loads.
PRECEDENCE_FIELDS = "turn_key string, record_id bigint"


def upsert_earliest_rows(
    version: Version,
    entity: Entity,
    df: DataFrame,
    order_column: str | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert the earliest row for each key and return the keys that were written.

    Rows are ordered by ``batch_id``, ``order_column`` and ``record_id``. If a late row precedes the
    stored row for its key, the file containing the stored row is rewritten without it; rows that
    arrive in order are simply appended. Rows loaded by a batch job are never replaced.
    Pass the key column of ``df`` as ``ids`` to avoid computing ``df`` twice.
    """
    sort_columns = ["batch_id", "turn_key", "record_id"]
    df = df.withColumn("turn_key", F.col(order_column) if order_column else F.lit(""))
    stored = version.read(
        entity.table, f"{entity.warehouse_schema}, {PRECEDENCE_FIELDS}"
    )
    existing = prefilter_by_keys(stored, df.select(entity.key) if ids is None else ids)
    existing = existing.select(entity.key, F.struct(sort_columns).alias("rival"))
    precedes_existing = F.isnotnull("rival.turn_key") & (
        F.struct(sort_columns) < F.col("rival")
    )
    upserts = checkpoint(
        first_per_group(
            df.select(*entity.warehouse_columns, *sort_columns[1:]),
            [entity.key],
            sort_columns,
        )
        .join(existing, entity.key, "left")
        .filter(F.isnull("rival") | precedes_existing)
    )
    superseded = upserts.filter(F.isnotnull("rival")).select(
        entity.key, "rival.batch_id"
    )
    if batch_ids := collect_batch_ids(superseded):
        remove_rows(version, entity.table, superseded.select(entity.key), batch_ids)
    version.append(entity.table, upserts.drop("rival"))
    return upserts.select(entity.key)
