"""Batch-level validation: a single key violation rejects the entire lake batch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.loading.keys import (
    ENTITY_KEY,
    NULLABLE_PARENT_ENTITIES,
    get_candidate_keys,
    with_warehouse_presence,
)
from channelhouse.model import Tables, union_all
from channelhouse.sources.scratch import checkpoint


class BatchValidationResult(NamedTuple):
    """The accepted batch ids, and the rejected batches' violations, one row per batch and id."""

    accepted: list[str]
    violations: DataFrame


def validate_batches(
    lake: Tables, warehouse: Tables, batch_ids: Sequence[str]
) -> BatchValidationResult:
    """Validate batches in order, each against the warehouse plus previously accepted batches.

    The tables are read once for all batches. Only ids that could violate a key are checkpointed,
    and each batch is then validated from those alone.
    """
    suspect_ids = checkpoint(_find_suspect_ids(lake, warehouse))
    accepted_batch_ids: list[str] = []
    for batch_id in batch_ids:
        if _find_key_violations(
            suspect_ids.filter(F.col("batch_id") == batch_id), accepted_batch_ids
        ).isEmpty():
            accepted_batch_ids.append(batch_id)
    return BatchValidationResult(
        accepted_batch_ids, _find_key_violations(suspect_ids, accepted_batch_ids)
    )


def _find_suspect_ids(lake: Tables, warehouse: Tables) -> DataFrame:
    """Return the ids that could violate a key, one row per batch and id.

    Each row has the id's record count, its child reference count, the earlier batches that contain
    it, and whether it is already in the warehouse.
    """
    primary_keys = get_candidate_keys(lake).withColumn("is_owner", F.lit(True))
    foreign_keys = (
        lake[entity].select(
            "batch_id",
            F.lit(entity.parent.name).alias("entity"),
            F.col(entity.parent.key).alias("id"),
            F.lit(False).alias("is_owner"),
        )
        for entity in NULLABLE_PARENT_ENTITIES
    )
    all_keys = union_all(
        [primary_keys, union_all(foreign_keys).filter(F.isnotnull("id"))]
    )
    key_stats = all_keys.groupBy("batch_id", *ENTITY_KEY).agg(
        F.count_if("is_owner").alias("records"),
        F.count_if(~F.col("is_owner")).alias("children"),
    )
    # Each id has one row per batch here, so the window partitions are small.
    window = Window.partitionBy(ENTITY_KEY).orderBy("batch_id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_batches = F.collect_list(
        F.when(F.col("records") > 0, F.col("batch_id"))
    ).over(window)
    key_stats = with_warehouse_presence(
        key_stats.withColumn("earlier_holders", earlier_batches), warehouse, all_keys
    )
    return key_stats.filter(
        F.isnull("id")
        | (F.col("records") != 1)
        | F.col("in_warehouse")
        | (F.size("earlier_holders") > 0)
    )


def _find_key_violations(
    suspect_ids: DataFrame, accepted_batch_ids: list[str]
) -> DataFrame:
    """Return ids that violate a key given the accepted batches, with offending record counts."""
    record_count = F.col("records")
    accepted_batches = F.lit(accepted_batch_ids).cast("array<string>")
    already_exists = F.col("in_warehouse") | F.arrays_overlap(
        "earlier_holders", accepted_batches
    )
    pk_violation_count = F.when(
        F.isnull("id") | (record_count > 1) | already_exists, record_count
    ).otherwise(0)
    orphan_count = F.when(
        (record_count == 0) & ~already_exists, F.col("children")
    ).otherwise(0)
    return suspect_ids.filter(pk_violation_count + orphan_count > 0).select(
        "batch_id",
        *ENTITY_KEY,
        pk_violation_count.alias("key_violations"),
        orphan_count.alias("orphans")
    )
