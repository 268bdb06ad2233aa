"""Row-level validation: accept new rows, skip existing ones, and reject null ids and orphans."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.loading.keys import select_record_keys
from channelhouse.model import COMMENT, Entity, Tables, union_all
from channelhouse.operators.groups import first_per_group
from channelhouse.operators.joins import lookup, prefilter_by_keys, salted_lookup
from channelhouse.sources.scratch import staged_table


class RowValidationResult(NamedTuple):
    """Rows that pass the id and parent checks, the subset to load, and the rejected rows' keys."""

    eligible: DataFrame
    accepted: DataFrame
    set_aside: DataFrame


def validate_rows(
    df: DataFrame, entity: Entity, warehouse: Tables, new_parents: DataFrame | None
) -> RowValidationResult:
    """Validate one entity's rows from any number of batches as if the batches loaded sequentially.

    ``new_parents`` holds the eligible parent rows of the same run. Each is visible from its own
    batch onward, so comparing batch ids avoids scanning the warehouse once per batch. A row flagged
    ``retried`` was rejected earlier and cannot match a parent from a later batch.

    The warehouse is prefiltered so that only keys the rows may reference are shuffled.
    """
    reason = F.when(F.isnull(entity.key), "id is null")
    if entity.parent:
        foreign_key = entity.parent.key
        existing_parents = prefilter_by_keys(
            warehouse[entity.parent], df.select(foreign_key)
        )
        existing_parents = existing_parents.select(
            foreign_key, "batch_id", F.lit(True).alias("is_old")
        )
        parents = union_all(
            [existing_parents, new_parents.select(foreign_key, "batch_id")]
        ).groupBy(foreign_key)
        parents = parents.agg(
            F.min("batch_id").alias("since"), F.some("is_old").alias("is_old")
        )
        if entity is COMMENT:
            df = salted_lookup(df, parents, foreign_key, "record_id", "left")
        else:
            df = lookup(df, parents, [foreign_key], "left")
        is_parent_visible = (F.col("since") <= F.col("batch_id")) | (
            F.col("is_old") & ~F.col("retried")
        )
        reason = reason.when(
            ~F.coalesce(is_parent_visible, F.isnull(foreign_key)),
            F.format_string(f"{entity.parent.name} %s is not loaded", foreign_key),
        )
        df = staged_table(
            df.select("record_id", *entity.warehouse_columns, reason.alias("reason"))
        )
    else:
        df = df.withColumn("reason", reason)
    eligible = df.filter(F.isnull("reason"))
    deduplicated = first_per_group(eligible, [entity.key], ["batch_id", "record_id"])
    existing_keys = prefilter_by_keys(
        warehouse[entity].select(entity.key), eligible.select(entity.key)
    )
    return RowValidationResult(
        eligible,
        accepted=deduplicated.join(existing_keys, entity.key, "left_anti"),
        set_aside=select_record_keys(
            df.filter(F.isnotnull("reason")), entity, "reason"
        ),
    )
