"""Channel-level validation: a key violation rejects only the affected channel.

A *load unit* is one channel in one batch. It contains that batch's channel, playlist and video
records with its ``channel_id``, and that batch's comments on those videos.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.loading.keys import (
    ENTITY_KEY,
    get_candidate_keys,
    primary_key_violations,
)
from channelhouse.model import (
    CHANNEL_BATCH_KEY,
    COMMENT,
    VIDEO,
    VIDEO_BATCH_KEY,
    Entity,
    Tables,
    collect_batch_ids,
)
from channelhouse.operators.joins import lookup, filter_by_keys
from channelhouse.sources.scratch import checkpoint, staged_table

LOAD_UNIT_KEY = CHANNEL_BATCH_KEY


class ChannelValidationResult(NamedTuple):
    """The result per load unit, the accepted records, their keys, and the rejected keys."""

    units: DataFrame
    accepted: Tables
    loaded: DataFrame
    set_aside: DataFrame


def validate_channels(
    pending: Tables,
    lake: Tables,
    warehouse: Tables,
    selected_channels: DataFrame | None = None,
) -> ChannelValidationResult:
    """Validate each load unit against the warehouse plus the units accepted from earlier batches.

    ``pending`` holds the records waiting to load, and ``lake`` holds all records of their batches.
    If given, ``selected_channels`` must contain distinct channel ids. Only those channels form
    units, and records outside those units are ignored.
    """
    unit_keys = lake.channels.select(LOAD_UNIT_KEY).distinct()
    if selected_channels is not None:
        unit_keys = unit_keys.join(selected_channels, "channel_id", "left_semi")
    unit_keys = checkpoint(unit_keys)

    def get_unit_records(entity: Entity) -> DataFrame:
        df = pending[entity]
        if entity is COMMENT:
            df = lookup(
                df, _get_video_owners(lake.videos, unit_keys), VIDEO_BATCH_KEY, "left"
            )
        return (
            df
            if selected_channels is None
            else staged_table(filter_by_keys(df, unit_keys))
        )

    unit_records = Tables(get_unit_records)
    violation_reason = (
        F.when(F.isnull("id"), "id is null")
        .when(F.col("in_warehouse"), "id is loaded already")
        .otherwise("id is repeated in the batch")
    )
    violations = primary_key_violations(
        pending if selected_channels is None else unit_records, warehouse
    ).select(
        "batch_id",
        *ENTITY_KEY,
        F.concat_ws(" ", "entity", violation_reason).alias("fault"),
    )
    candidate_keys = get_candidate_keys(unit_records, "channel_id")
    candidate_keys = checkpoint(
        lookup(candidate_keys, violations, [*ENTITY_KEY, "batch_id"], "left")
    )

    entity_col = F.col("entity")
    units = candidate_keys.groupBy(LOAD_UNIT_KEY).agg(
        F.count_if(entity_col == VIDEO.name).alias("videos"),
        F.count_if(entity_col == COMMENT.name).alias("comments"),
        F.min("fault").alias("fault"),
    )
    units = checkpoint(units.join(unit_keys, LOAD_UNIT_KEY, "left_semi"))
    valid_keys = lookup(
        candidate_keys, units.filter(F.isnull("fault")), LOAD_UNIT_KEY, "left_semi"
    )
    units = checkpoint(_build_unit_results(units, _find_conflicting_units(valid_keys)))

    def get_accepted_records(entity: Entity) -> DataFrame:
        return lookup(
            unit_records[entity], units.filter("loaded"), LOAD_UNIT_KEY, "left_semi"
        )

    keys_with_status = lookup(candidate_keys, units, LOAD_UNIT_KEY, "left").fillna(
        {"loaded": False, "reason": "belongs to no channel record of its batch"}
    )
    key_columns = ["batch_id", "entity", "record_id", "id"]
    loaded_keys = keys_with_status.filter("loaded").select(*key_columns, "channel_id")
    rejected_keys = keys_with_status.filter(~F.col("loaded")).select(
        *key_columns, "reason"
    )
    return ChannelValidationResult(
        units, Tables(get_accepted_records), loaded_keys, rejected_keys
    )


def _get_video_owners(videos: DataFrame, units: DataFrame) -> DataFrame:
    """Map each video in a batch to the ``channel_id`` of a load unit that contains it.

    If several units contain the video, all are rejected for the duplicate id, so any one will do.
    """
    unit_videos = lookup(videos, units, LOAD_UNIT_KEY, "left_semi")
    return unit_videos.groupBy(VIDEO_BATCH_KEY).agg(
        F.min("channel_id").alias("channel_id")
    )


def _find_conflicting_units(valid_keys: DataFrame) -> DataFrame:
    """Return the load units that share an id with an accepted unit from an earlier batch.

    Valid units contain an id at most once per batch, so the list of units per id is short, and
    most ids of a channel share the same list. Conflicts are resolved in batch order using only
    those few distinct lists.
    """
    unit_list = F.sort_array(F.collect_list(F.struct(LOAD_UNIT_KEY))).alias("contest")
    conflicts = (
        valid_keys.groupBy(ENTITY_KEY).agg(unit_list).filter(F.size("contest") > 1)
    )
    conflict_units = checkpoint(
        conflicts.select("contest").distinct().select("*", F.inline("contest"))
    )
    remaining = conflict_units
    for batch_id in collect_batch_ids(conflict_units)[1:]:
        resolved_conflicts = remaining.filter(F.col("batch_id") < batch_id).select(
            "contest"
        )
        rejected = remaining.filter(F.col("batch_id") == batch_id).join(
            resolved_conflicts, "contest", "left_semi"
        )
        remaining = checkpoint(
            lookup(
                remaining,
                rejected.select(LOAD_UNIT_KEY).distinct(),
                LOAD_UNIT_KEY,
                "left_anti",
            )
        )
    accepted = remaining.select(LOAD_UNIT_KEY).distinct()
    return (
        conflict_units.select(LOAD_UNIT_KEY)
        .distinct()
        .join(accepted, LOAD_UNIT_KEY, "left_anti")
    )


def _build_unit_results(units: DataFrame, conflicting_units: DataFrame) -> DataFrame:
    conflicts = conflicting_units.withColumn(
        "lateness", F.lit("an earlier batch has loaded one of its ids")
    )
    reason = F.coalesce("fault", "lateness")
    return units.join(conflicts, LOAD_UNIT_KEY, "left").select(
        *LOAD_UNIT_KEY,
        reason.isNull().alias("loaded"),
        F.when(reason.isNull(), F.col("videos")).otherwise(0).alias("videos_loaded"),
        F.when(reason.isNull(), F.col("comments"))
        .otherwise(0)
        .alias("comments_loaded"),
        reason.alias("reason"),
    )
