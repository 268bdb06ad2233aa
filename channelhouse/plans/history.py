"""History: track each channel's name, description and status in an SCD Type 2 table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.groups import get_latest_records
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.sources.store import Store, find_pending_batches

_TABLE = "channel_history"
_SCHEMA = (
    "channel_id string, version_no int, channel_name string, channel_description string, "
    "channel_status string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_TRACKED_COLUMNS = ["channel_name", "channel_description", "channel_status"]


def build_channel_versions(records: DataFrame) -> DataFrame:
    """Return one row per interval in which a channel's tracked columns were unchanged.

    Records with the same ``harvested_at`` are deduplicated to the last one stored. Reverting to
    earlier values starts a new version. The current version has a null ``valid_to``.
    """
    snapshots = get_latest_records(records, "channel_id", "harvested_at").select(
        "channel_id",
        F.col("harvested_at").alias("valid_from"),
        F.struct(_TRACKED_COLUMNS).alias("state"),
    )
    snapshots = ordered_scan(
        snapshots, ["channel_id"], ["valid_from"], previous=["state"]
    )
    changes = snapshots.filter(~F.col("state").eqNullSafe(F.col("previous_state")))
    changes = changes.select("channel_id", "valid_from", "state")
    return ordered_scan(
        changes, ["channel_id"], ["valid_from"], following=["valid_from"]
    ).select(
        "channel_id",
        F.col("position").cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
    )


def merge_history(
    records: DataFrame, store: Store, batches: Collection[str] | None = None
) -> list[str]:
    """Merge the given batches (default: all pending) of lake channel records into the history.

    A late-arriving record can split or shift an existing version. Channels in new or updated
    batches are therefore rebuilt from all of their merged records; other channels are carried over
    unchanged.
    """
    version = store.current()
    pending = find_pending_batches(
        records.select("batch_id", "record_id"), version.inputs, batches
    )
    if not pending:
        return []
    batches = list(pending)
    affected_ids = (
        records.filter(F.col("batch_id").isin(batches)).select("channel_id").distinct()
    )
    merged = records.filter(F.col("batch_id").isin(*version.batches, *batches))
    rebuilt = build_channel_versions(
        lookup(merged, affected_ids, ["channel_id"], "left_semi")
    )
    unchanged = lookup(
        version.read(_TABLE, _SCHEMA), affected_ids, ["channel_id"], "left_anti"
    )
    version.replace_all({_TABLE: unchanged.unionByName(rebuilt)})
    version.inputs.update(pending)
    version.commit(batches)
    return batches


def read_history(store: Store) -> DataFrame:
    """Read the channel history as of the latest merge."""
    return store.current().read(_TABLE, _SCHEMA)
