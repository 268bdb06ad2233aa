"""Harvest: ingest the API responses for the requested channels into the lake."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.extraction.calls import apply_retries
from channelhouse.extraction.endpoints import MAX_COMMENTS, MAX_VIDEOS
from channelhouse.extraction.requests import ExtractionResult, extract_requests
from channelhouse.functions.arithmetic import total
from channelhouse.model import (
    CALL_KEY,
    CHANNEL,
    COMMENT,
    PLAYLIST,
    REQUEST_KEY,
    VIDEO,
    Entity,
    column_names,
    union_all,
)
from channelhouse.operators.joins import lookup, filter_by_keys, prefilter_by_keys
from channelhouse.operators.ordered import ordered_scan
from channelhouse.sources.lake import (
    QUARANTINE_SCHEMA,
    REQUEST_LOG_SCHEMA,
    Lake,
    next_record_id,
    reserve_record_ids,
    write_records,
)
from channelhouse.sources.rewrite import remove_rows
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import Version, find_pending_batches

ERROR_MODES = ("raise", "quarantine", "refuse_request")

_EXTRACTED_ENTITIES = (CHANNEL, VIDEO, COMMENT)
# Columns that uniquely identify a rejected record within a request.
_ID_COLUMNS = ["record_id", "video_id", "comment_id", "pos"]
_VALIDATION_COLUMNS = [*REQUEST_KEY, *_ID_COLUMNS, "reject_reason"]
_REJECT_SCHEMA = f"{QUARANTINE_SCHEMA}, record_id bigint"
# The log also stores the start of each request's record id block and the caps defining its layout.
_LOG_SCHEMA = f"{REQUEST_LOG_SCHEMA}, record_id bigint, caps string"


class HarvestError(RuntimeError):
    """Raised when a required API call failed or an item is invalid. Nothing is stored."""


def harvest(
    requests: DataFrame,
    responses: DataFrame,
    lake: Lake,
    batches: Collection[str] | None = None,
    *,
    retries: DataFrame | None = None,
    on_error: str = "raise",
    max_videos: int = MAX_VIDEOS,
    max_comments: int = MAX_COMMENTS,
) -> list[str]:
    """Ingest the given batches (default: all) into the lake and return those with new input.

    Each distinct request produces one channel record, one playlist record, up to ``max_videos``
    videos and up to ``max_comments`` comments per video. ``on_error`` controls how a failed call or
    an invalid item is handled:

    * ``raise``: fail the run with ``HarvestError`` before any write;
    * ``quarantine``: reject the record and its child records;
    * ``refuse_request``: reject all records of the request.

    The lake's quarantine table and request log record what was rejected and why. A stored batch is
    backfilled when requests or responses arrive late, or when ``retries`` resolve failed calls: only
    the missing records are added. A request is backfilled only if the caps match its first harvest.
    """
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    if min(max_videos, max_comments) < 1:
        raise ValueError("max_videos and max_comments must be at least 1")
    version = lake.current()
    run = HarvestRun(version, on_error, max_videos, max_comments)
    inputs = [requests.select(REQUEST_KEY), responses.select(CALL_KEY)]
    inputs += [] if retries is None else [retries.select(*CALL_KEY, "attempt")]
    keys = union_all(inputs).withColumn("caps", F.lit(run.caps))
    pending = find_pending_batches(keys, version.inputs, batches)
    if not pending:
        return []

    is_pending = F.col("batch_id").isin(*pending)
    responses = responses.filter(is_pending)
    if retries is not None:
        responses = apply_retries(responses, retries.filter(is_pending))
    run.store(requests.filter(is_pending), responses, pending)
    version.inputs.update(pending)
    version.commit(pending)
    return list(pending)


@dataclass(frozen=True)
class HarvestRun:
    """Writes one harvest to a lake version, which the caller must commit.

    Record ids are assigned in batch, channel and arrival order, so the first record among
    duplicates is deterministic regardless of partitioning. Each request reserves a block of ids,
    so a record also gets the same id whenever its request is reprocessed. ``by_endpoint`` indicates
    that the responses' storage layout lets a read of one endpoint prune the others.
    """

    version: Version
    on_error: str = "quarantine"
    max_videos: int = MAX_VIDEOS
    max_comments: int = MAX_COMMENTS
    by_endpoint: bool = False

    @property
    def block_size(self) -> int:
        return self.max_videos * self.max_comments

    @property
    def caps(self) -> str:
        return f"{self.max_videos} videos, {self.max_comments} comments"

    def store(
        self, requests: DataFrame, responses: DataFrame, batches: Collection[str]
    ) -> None:
        """Ingest new requests and backfill existing requests that have rejected records."""
        requests = requests.select(REQUEST_KEY).distinct()
        if self.version.batches.keys().isdisjoint(batches):
            extracted = self._extracted(self._with_new_blocks(requests), responses)
            validation = checkpoint(_summarize_validation(extracted))
        else:
            extracted, validation = self._missing_records(requests, responses, batches)

        rejects = _select_rejects(validation)
        if self.on_error == "raise" and (reject := rejects.first()):
            raise HarvestError(
                f"nothing was stored, because of rejects such as {reject.asDict()}"
            )
        log = _build_request_log(validation, self.on_error == "refuse_request")
        log = log.withColumn("caps", F.lit(self.caps))
        if self.on_error == "refuse_request":
            log = checkpoint(log)
            valid_requests = log.filter("stored").select(REQUEST_KEY)
            valid_dfs = (
                lookup(df, valid_requests, REQUEST_KEY, "left_semi") for df in extracted
            )
        else:
            valid_dfs = (df.filter(F.isnull("reject_reason")) for df in extracted)
        if (
            last_block_start := validation.agg(_last_block_start_id()).first()[0]
        ) is not None:
            reserve_record_ids(self.version, last_block_start + self.block_size)
        tables = {
            **_build_lake_records(ExtractionResult(*valid_dfs)),
            "quarantine": rejects,
            "request_log": log,
        }
        write_records(self.version, tables, ids_reserved=True)

    def _extracted(
        self, blocks: DataFrame, responses: DataFrame, few: bool = False
    ) -> ExtractionResult:
        caps = self.max_videos, self.max_comments
        return extract_requests(
            blocks, responses, *caps, few=few, by_endpoint=self.by_endpoint
        )

    def _with_new_blocks(self, requests: DataFrame) -> DataFrame:
        offset = (F.col("position") - 1) * self.block_size
        start_id = (next_record_id(self.version) + offset).alias("record_id")
        return ordered_scan(requests, [], REQUEST_KEY).select(*REQUEST_KEY, start_id)

    def _missing_records(
        self, requests: DataFrame, responses: DataFrame, batches: Collection[str]
    ) -> tuple[ExtractionResult, DataFrame]:
        """Return the missing records and validation summary for new or updated requests.

        Also deletes their previous rejects and log entries. If an already stored record would now
        be rejected, its request received less input than before and is left unchanged.
        """

        def read_table(table: str, schema: str) -> DataFrame:
            return self.version.read(table, schema).filter(
                F.col("batch_id").isin(*batches)
            )

        requests = checkpoint(requests)
        log = prefilter_by_keys(read_table("request_log", _LOG_SCHEMA), requests)
        old_rejects = checkpoint(
            filter_by_keys(read_table("quarantine", _REJECT_SCHEMA), requests)
        )
        incomplete = old_rejects.select(REQUEST_KEY).distinct()
        retryable = log.filter(F.col("caps") == self.caps).join(incomplete, REQUEST_KEY)
        new_blocks = self._with_new_blocks(requests.join(log, REQUEST_KEY, "left_anti"))
        blocks = checkpoint(
            union_all(
                [
                    new_blocks.withColumn("is_new", F.lit(True)),
                    retryable.select(new_blocks.columns),
                ]
            )
        )
        extracted = self._extracted(blocks.drop("is_new"), responses, few=True)
        validation = checkpoint(_summarize_validation(extracted))

        def read_record_ids(entity: Entity) -> DataFrame:
            ids = read_table(entity.table, "batch_id string, record_id bigint")
            return ids.withColumn("entity", F.lit(entity.name))

        existing_ids = checkpoint(
            self._in_blocks(
                union_all(map(read_record_ids, _EXTRACTED_ENTITIES)), blocks
            )
        )
        regressions = _select_rejects(validation).join(
            existing_ids, ["record_id", "entity"], "left_semi"
        )
        reject_counts = (
            old_rejects.union(_select_rejects(validation))
            .groupBy(old_rejects.columns)
            .count()
        )
        changes = union_all(
            [reject_counts.filter(F.col("count") == 1), blocks.filter("is_new")]
        )
        updated_requests = blocks.select(REQUEST_KEY).join(
            changes, REQUEST_KEY, "left_semi"
        )
        updated_requests = checkpoint(
            updated_requests.join(regressions, REQUEST_KEY, "left_anti")
        )
        for table in ("quarantine", "request_log"):
            remove_rows(self.version, table, updated_requests, batches)

        def select_missing(entity: Entity, df: DataFrame) -> DataFrame:
            entity_ids = existing_ids.filter(F.col("entity") == entity.name)
            df = df.join(updated_requests, REQUEST_KEY, "left_semi")
            # With batch_id as the first join key, the partitioned write can reuse the join's sort.
            return df.join(entity_ids, ["batch_id", "record_id"], "left_anti")

        channels, videos, comments = map(select_missing, _EXTRACTED_ENTITIES, extracted)
        validation = validation.join(updated_requests, REQUEST_KEY, "left_semi")
        # Checkpoint channels and validation, which each feed two tables; the others feed only one.
        return ExtractionResult(checkpoint(channels), videos, comments), checkpoint(
            validation
        )

    def _in_blocks(self, ids: DataFrame, blocks: DataFrame) -> DataFrame:
        """Prefilter ``ids`` to rows whose ``record_id`` is in a block; may keep false positives.

        Ids are bucketed into ranges of ``block_size``, so each block is covered by the buckets of
        its first and last id.
        """
        bucket = F.expr(f"record_id div {self.block_size}").alias("span")
        block_bounds = F.explode(
            F.array("record_id", F.col("record_id") + self.block_size - 1)
        )
        block_buckets = blocks.select(block_bounds.alias("record_id")).select(bucket)
        return prefilter_by_keys(ids.select("*", bucket), block_buckets).drop("span")


def _select_rejects(validation: DataFrame) -> DataFrame:
    return validation.filter(F.isnotnull("reject_reason")).select(
        column_names(_REJECT_SCHEMA)
    )


def _summarize_validation(extracted: ExtractionResult) -> DataFrame:
    """Return one row per channel and per reject, and count other records by request and entity."""
    all_records = union_all(
        df.select(
            *(name for name in _VALIDATION_COLUMNS if name in df.columns)
        ).withColumn("entity", F.lit(entity.name))
        for entity, df in zip((CHANNEL, VIDEO, COMMENT), extracted)
    )
    keep_ids = F.isnotnull("reject_reason") | (F.col("entity") == CHANNEL.name)
    id_cols = [F.when(keep_ids, F.col(name)).alias(name) for name in _ID_COLUMNS]
    return all_records.groupBy(*REQUEST_KEY, "entity", "reject_reason", *id_cols).agg(
        F.count("*").alias("records")
    )


def _build_request_log(validation: DataFrame, all_or_nothing: bool) -> DataFrame:
    """Return one row per request with its stored record counts or the reason it was rejected."""

    def first_reason(entity: Entity) -> Column:
        return F.min(F.when(F.col("entity") == entity.name, F.col("reject_reason")))

    required_entities = (CHANNEL, VIDEO, COMMENT) if all_or_nothing else (CHANNEL,)
    reason = F.coalesce(*map(first_reason, required_entities))

    def stored_count(entity: Entity) -> Column:
        is_valid = (F.col("entity") == entity.name) & F.isnull("reject_reason")
        valid_count = total(F.when(is_valid, F.col("records")))
        return (
            F.when(reason.isNull(), valid_count)
            .otherwise(0)
            .alias(f"{entity.name}_records")
        )

    return validation.groupBy(REQUEST_KEY).agg(
        reason.isNull().alias("stored"),
        stored_count(VIDEO),
        stored_count(COMMENT),
        reason.alias("reject_reason"),
        _last_block_start_id().alias("record_id"),
    )


def _last_block_start_id() -> Column:
    """Aggregate validation rows to the last block's start id, which is its channel's record id."""
    return F.max(F.when(F.col("entity") == CHANNEL.name, F.col("record_id")))


def _build_lake_records(valid_records: ExtractionResult) -> dict[str, DataFrame]:
    playlists = valid_records.channels.withColumn(
        "harvested_at", F.col("playlist_harvested_at")
    )
    entity_dfs = {
        CHANNEL: valid_records.channels,
        PLAYLIST: playlists,
        VIDEO: valid_records.videos,
        COMMENT: valid_records.comments,
    }
    return {
        entity.table: df.select(entity.lake_columns)
        for entity, df in entity_dfs.items()
    }
