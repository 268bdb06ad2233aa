"""Load: append pending lake records to the warehouse while enforcing its key constraints."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.loading.keys import get_candidate_keys, select_record_keys
from channelhouse.loading.shape import build_load_candidates
from channelhouse.loading.single_rows import validate_rows
from channelhouse.loading.whole_batches import BatchValidationResult, validate_batches
from channelhouse.loading.whole_channels import LOAD_UNIT_KEY, validate_channels
from channelhouse.model import ENTITIES, Entity, Tables, union_all
from channelhouse.operators.joins import lookup, filter_by_keys
from channelhouse.sources.rewrite import remove_rows
from channelhouse.sources.store import Version, find_pending_batches
from channelhouse.sources.warehouse import (
    LOAD_LOG_SCHEMA,
    Warehouse,
    read_version_tables,
)

log = logging.getLogger(__name__)

CONFLICT_MODES = ("error", "refuse_batch", "refuse_channel", "skip")

# Statuses for batches that were not fully loaded.
REFUSED = "refused"
PARTLY_LOADED = "partly loaded"
# Outcomes for records that were not quarantined.
LOADED, SKIPPED = "loaded", "skipped"


class KeyViolationError(RuntimeError):
    """Raised when a batch would violate a primary or foreign key constraint. Nothing is loaded."""


def load(
    lake: Tables,
    warehouse: Warehouse,
    batches: Collection[str] | None = None,
    *,
    on_conflict: str = "error",
    on_table_written: Callable[[Entity], None] = lambda entity: None,
) -> list[str]:
    """Load pending records from the given lake batches (default: all); return the batches loaded.

    The result is equivalent to loading the batches sequentially in batch order, but each table is
    read and written once. Existing rows are never updated. ``on_conflict`` controls how a null,
    duplicate or already loaded id, or a missing parent, is handled:

    * ``error``: fail the run with ``KeyViolationError`` before any write;
    * ``refuse_batch``: reject the batch, which can still be loaded in another mode;
    * ``refuse_channel``: reject all of the channel's records in that batch;
    * ``skip``: skip only that record.

    Late-arriving records for a loaded batch are picked up by the next run under the same rules. In
    the last two modes, records that were quarantined because these were missing are loaded too.

    ``on_table_written`` is a progress callback invoked after each table, parents first. All tables
    are committed atomically at the end, so an interrupted run can be recovered by rerunning it.
    """
    if on_conflict not in CONFLICT_MODES:
        raise ValueError(
            f"on_conflict must be one of {CONFLICT_MODES}, not {on_conflict!r}"
        )
    warehouse.create()
    version = warehouse.current()
    processed = {
        batch_id: fingerprint
        for batch_id, fingerprint in version.inputs.items()
        if on_conflict == "refuse_batch" or version.batches[batch_id] != REFUSED
    }
    pending = find_pending_batches(_select_record_ids(lake), processed, batches)
    if not pending:
        return []

    loaded = list(pending)
    run = _LoadRun(
        lake, loaded, read_version_tables(version), version, on_table_written
    )
    if on_conflict == "skip":
        run.load_new_rows()
    elif on_conflict == "refuse_channel":
        run.load_whole_channels()
    else:
        loaded = run.load_whole_batches(must_load_all=on_conflict == "error")
    version.inputs.update(pending)
    version.commit(loaded)
    return loaded


def load_selected_channels(
    lake: Tables,
    warehouse: Warehouse,
    selected: DataFrame,
    batches: Collection[str] | None = None,
) -> None:
    """Load each ``channel_id`` in ``selected`` atomically for each pending batch.

    Records of other channels are ignored and remain pending for a later load in any mode.
    ``Warehouse.channel_log`` and ``Warehouse.unknown_channels`` report what was not loaded and why.
    """
    warehouse.create()
    version = warehouse.current()
    processed = {
        b: fingerprint
        for b, fingerprint in version.inputs.items()
        if version.batches[b] != REFUSED
    }
    pending = list(find_pending_batches(_select_record_ids(lake), processed, batches))
    selected = selected.select("channel_id").distinct()
    _LoadRun(lake, pending, read_version_tables(version), version).load_whole_channels(
        selected
    )

    known_ids = (lake if batches is None else lake.in_batches(batches)).channels.select(
        "channel_id"
    )
    unknown_ids = lookup(selected, known_ids.distinct(), ["channel_id"], "left_anti")
    reason = F.lit("the lake has no record of this channel")
    version.replace_all({"unknown_channels": unknown_ids.withColumn("reason", reason)})
    for batch_id in pending:
        version.batches[batch_id] = PARTLY_LOADED
        version.inputs.pop(batch_id, None)
    version.commit()


@dataclass(frozen=True)
class _LoadRun:
    """State of one load: the lake, pending batches, pre-load warehouse snapshot and new version."""

    lake: Tables
    batches: list[str]
    before: Tables
    version: Version
    on_table_written: Callable[[Entity], None] = lambda entity: None

    def load_new_rows(self) -> None:
        # A late-arriving parent may resolve orphaned records in its own batch or any later one.
        retry_batches = [
            batch_id for batch_id in self.version.batches if batch_id >= self.batches[0]
        ]
        records = self._waiting(retry_batches)
        if retry_batches:
            retried = get_candidate_keys(records, "retried").filter("retried")
            remove_rows(
                self.version,
                "quarantine",
                retried.select("entity", "record_id"),
                retry_batches,
            )
        candidates = self._shaped(records)
        parents = None
        outcomes = []
        quarantined = []
        for entity in ENTITIES:
            validation = validate_rows(candidates[entity], entity, self.before, parents)
            loaded = self._write(entity, validation.accepted).select(
                "record_id", "outcome"
            )
            outcomes.append(
                select_record_keys(validation.eligible, entity).join(
                    loaded, "record_id", "left"
                )
            )
            quarantined.append(validation.set_aside)
            parents = validation.eligible
        load_log = union_all(outcomes).fillna({"outcome": SKIPPED})
        self.version.append_all(
            {"load_log": load_log, "quarantine": union_all(quarantined)}
        )

    def load_whole_channels(self, selected: DataFrame | None = None) -> None:
        seen_batches = self._begun()
        records = self._waiting(retry=seen_batches)
        validation = validate_channels(
            records, self.lake.in_batches(self.batches), self.before, selected
        )
        if seen_batches:
            validated = union_all([validation.loaded, validation.set_aside])
            remove_rows(
                self.version,
                "quarantine",
                validated.select("entity", "record_id"),
                seen_batches,
            )
            stale_rejections = validation.units.select(
                *LOAD_UNIT_KEY, F.lit(False).alias("loaded")
            )
            remove_rows(self.version, "channel_log", stale_rejections, seen_batches)
        self._write_all(validation.accepted)
        logs = {
            "load_log": validation.loaded.withColumn("outcome", F.lit(LOADED)),
            "quarantine": validation.set_aside,
            "channel_log": validation.units,
        }
        self.version.append_all(logs)

    def load_whole_batches(self, must_load_all: bool) -> list[str]:
        records = self._waiting(retry=[])
        validation = validate_batches(records, self.before, self.batches)
        rejected = [
            batch_id for batch_id in self.batches if batch_id not in validation.accepted
        ]
        if rejected and must_load_all:
            example = validation.violations.first().asDict()
            raise KeyViolationError(
                f"batches {rejected} break keys, for example {example}"
            )
        if rejected:
            log.warning(
                "refusing batches %s; Warehouse.violations() says why", rejected
            )
        loaded = self._write_all(records.in_batches(validation.accepted))
        logs = {
            "load_log": loaded,
            "violations": validation.violations,
            "batch_log": self._batch_log(validation, loaded),
        }
        self.version.append_all(logs)
        self.version.batches.update(dict.fromkeys(rejected, REFUSED))
        return validation.accepted

    def _begun(self) -> list[str]:
        """Return the pending batches that an earlier run has already seen."""
        return [
            batch_id for batch_id in self.batches if batch_id in self.version.batches
        ]

    def _waiting(self, retry: list[str]) -> Tables:
        """Return unprocessed records, plus those quarantined in ``retry``, flagged ``retried``."""
        load_log = self.version.read("load_log", LOAD_LOG_SCHEMA)
        seen_batches = self._begun()
        quarantined = self.version.read("quarantine", LOAD_LOG_SCHEMA)
        processed = load_log.union(quarantined).filter(
            F.col("batch_id").isin(seen_batches)
        )
        quarantined = quarantined.filter(F.col("batch_id").isin(retry))

        def select_pending(entity: Entity) -> DataFrame:
            is_entity = F.col("entity") == entity.name
            df = self.lake.in_batches(self.batches)[entity].withColumn(
                "retried", F.lit(False)
            )
            if seen_batches:
                df = df.join(processed.filter(is_entity), "record_id", "left_anti")
            if retry:
                retry_df = quarantined.filter(is_entity).select("record_id")
                retry_df = filter_by_keys(self.lake.in_batches(retry)[entity], retry_df)
                df = df.unionByName(retry_df.withColumn("retried", F.lit(True)))
            return df

        return Tables(select_pending)

    @staticmethod
    def _batch_log(validation: BatchValidationResult, loaded: DataFrame) -> DataFrame:
        """Summarize each batch. All have either violations or loaded rows, so none is missed."""
        row_counts = loaded.select("batch_id", F.lit(1).alias("rows"))
        metrics = union_all([validation.violations, row_counts]).fillna(0)
        return metrics.groupBy("batch_id").agg(
            F.sum("key_violations").alias("key_violations"),
            F.sum("orphans").alias("orphans"),
            (F.sum("rows") > 0).alias("loaded"),
            F.sum("rows").alias("rows_loaded"),
        )

    def _shaped(self, records: Tables) -> Tables:
        """Build load candidates. A late-arriving video may need an already loaded playlist record."""
        in_batch_range = F.col("batch_id") >= min(self.batches, default="")
        return build_load_candidates(
            records, self.lake.playlists.filter(in_batch_range)
        )

    def _write_all(self, records: Tables) -> DataFrame:
        candidates = self._shaped(records)
        return union_all(
            [self._write(entity, candidates[entity]) for entity in ENTITIES]
        )

    def _write(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Append rows to an entity's table and return their load log entries."""
        source_record = F.col("record_id").alias("source_record")
        write_id = self.version.append(
            entity.table, df.select(*entity.warehouse_columns, source_record)
        )
        self.on_table_written(entity)
        schema = f"{entity.warehouse_schema}, source_record bigint"
        written = self.version.read(entity.table, schema, [write_id])
        written = written.withColumns(
            {"record_id": F.col("source_record"), "outcome": F.lit(LOADED)}
        )
        return select_record_keys(written, entity, "outcome")


def load_tally(warehouse: Warehouse) -> DataFrame:
    """Count the loaded, skipped and quarantined lake records per batch and entity."""
    outcomes = union_all([warehouse.load_log(), warehouse.quarantine()])
    return outcomes.groupBy("batch_id", "entity").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (LOADED, SKIPPED)
        ),
        F.count("reason").alias("set_aside"),
    )


def _select_record_ids(lake: Tables) -> DataFrame:
    return get_candidate_keys(lake).select("batch_id", "entity", "record_id")
