"""Update warehouse channels and videos from their latest lake records.

Loads are insert-only, so without a refresh the counts would keep their initial values. Each
refreshed row tracks its source record, so late-arriving records and reruns cannot overwrite it
with stale data.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.loading.shape import with_playlist_id
from channelhouse.model import CHANNEL, VIDEO, Entity, Tables, column_names
from channelhouse.operators.groups import get_latest_records
from channelhouse.sources.store import STORED, Version
from channelhouse.sources.warehouse import Warehouse

_PROVENANCE_FIELDS = "harvested_at timestamp_ntz, record_id bigint"


def refresh(
    lake: Tables, warehouse: Warehouse, batch_ids: Collection[str] | None = None
) -> None:
    """Update channels and videos in one commit from ``batch_ids`` (default: all loaded batches).

    No rows are inserted and no foreign keys change, so referential integrity is preserved.
    """
    version = warehouse.current()
    if batch_ids is None:
        batch_ids = [
            batch_id for batch_id, state in version.batches.items() if state == STORED
        ]
    for entity in (CHANNEL, VIDEO):
        _upsert_latest_records(lake.in_batches(batch_ids), entity, version, how="left")
    version.commit()


def upsert(lake: Tables, warehouse: Warehouse, entity: Entity) -> None:
    """Upsert channels or videos without validating the foreign keys of inserted rows."""
    version = warehouse.current()
    _upsert_latest_records(lake, entity, version, how="full")
    version.commit()


def read_refresh_outcomes(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's table with each row's last ``outcome``: inserted, updated or unchanged."""
    df = warehouse.current().read(
        entity.table, f"{entity.warehouse_fields}, outcome string"
    )
    return df.fillna({"outcome": "unchanged"})


def _upsert_latest_records(
    lake: Tables, entity: Entity, version: Version, how: str
) -> None:
    """Merge the latest record per key into the table. Existing videos keep their playlist."""
    latest_df = get_latest_records(lake[entity], entity.key)
    if entity is VIDEO:
        latest_df = with_playlist_id(latest_df, lake.playlists)
    schema = f"{entity.warehouse_schema}, {_PROVENANCE_FIELDS}"
    existing_df = version.read(entity.table, f"{schema}, outcome string")
    non_key_columns = column_names(schema)[1:]
    update_columns = [*entity.value_columns, *column_names(_PROVENANCE_FIELDS)]

    old, new = F.col("old"), F.col("new")
    joined_df = existing_df.select(
        entity.key, "outcome", F.struct(non_key_columns).alias("old")
    ).join(
        latest_df.select(entity.key, F.struct(non_key_columns).alias("new")),
        entity.key,
        how,
    )
    # Struct comparison is null-safe: null fields equal each other and sort before any value.
    is_newer = _select_struct_fields(
        new, column_names(_PROVENANCE_FIELDS)
    ) > _select_struct_fields(old, column_names(_PROVENANCE_FIELDS))
    is_unchanged = _select_struct_fields(
        new, entity.value_columns
    ) == _select_struct_fields(old, entity.value_columns)
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(~is_newer, F.col("outcome"))
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_columns = [
        F.when(is_newer if name in update_columns else old.isNull(), new[name])
        .otherwise(old[name])
        .alias(name)
        for name in non_key_columns
    ]
    version.replace_all(
        {
            entity.table: joined_df.select(
                entity.key, *merged_columns, outcome.alias("outcome")
            )
        }
    )


def _select_struct_fields(struct_col: Column, field_names: list[str]) -> Column:
    return F.struct(*(struct_col[name].alias(name) for name in field_names))
