"""Continuously harvest and load requests and responses, which may arrive in any order.

Each micro-batch produces one lake commit and one warehouse commit. Ingested calls are retained in
the lake because their request may arrive later. A request with a missing call is quarantined, as in
a batch harvest, and is reprocessed in the micro-batch that contains that call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.extraction.endpoints import (
    CHANNELS,
    COMMENT_THREADS,
    MAX_COMMENTS,
    MAX_VIDEOS,
    PLAYLISTS,
    SEARCH,
    VIDEOS,
)
from channelhouse.loading.shape import build_load_candidates
from channelhouse.model import (
    CHANNEL,
    COMMENT,
    PLAYLIST,
    REQUEST_KEY,
    RESPONSE_SCHEMA,
    VIDEO,
    Entity,
    collect_batch_ids,
    column_names,
    union_all,
)
from channelhouse.operators.joins import lookup, filter_by_keys, prefilter_by_keys
from channelhouse.plans.harvest import HarvestRun
from channelhouse.session import run_concurrently
from channelhouse.sources.lake import QUARANTINE_SCHEMA, Lake
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import STORED, Version
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming.first_rows import upsert_earliest_rows
from channelhouse.streaming.runner import start_stream

_LAKE_COMMIT_OFFSET_KEY = "lake_commits_loaded"
_PENDING_SCHEMA = "batch_id string, record_id bigint, video_id string"
_LANDED_SCHEMA = f"{RESPONSE_SCHEMA}, section int"
# Endpoints for partitions 1, 2, ... of ``landed_calls``. Existing lakes depend on this order.
_SECTION_ENDPOINTS = [
    e.name for e in (CHANNELS, PLAYLISTS, SEARCH, VIDEOS, COMMENT_THREADS)
]


def start_harvest(
    requests: DataFrame,
    responses: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    every: str | None = None,
    max_videos: int = MAX_VIDEOS,
    max_comments: int = MAX_COMMENTS,
) -> StreamingQuery:
    """Keep the lake equivalent to a batch harvest of all input so far, and load the warehouse.

    For each id, deduplication keeps the first record by batch, then requested channel (for
    comments: video, then position), even if it arrives last. A comment stays pending until its
    video has a record. Key integrity holds after every micro-batch, and every row joins to a
    channel.
    """

    def harvest_micro_batch(micro_batch: DataFrame, version: Version) -> None:
        batch_ids = collect_batch_ids(micro_batch)
        is_call = F.isnotnull("endpoint")
        batch_filter = F.col("batch_id").isin(batch_ids)
        incoming_calls = micro_batch.filter(is_call)
        _append_landed_calls(
            version, incoming_calls.select(column_names(RESPONSE_SCHEMA))
        )
        rejects = version.read("quarantine", QUARANTINE_SCHEMA).filter(batch_filter)
        rejects = rejects.withColumn(
            "request_key", F.coalesce("video_id", "channel_id")
        )
        retryable = filter_by_keys(
            rejects, incoming_calls.select("batch_id", "request_key")
        )
        affected_requests = (
            micro_batch.filter(~is_call)
            .select(REQUEST_KEY)
            .union(retryable.select(REQUEST_KEY))
        )
        landed_calls = _read_landed_calls(version).filter(batch_filter)
        run = HarvestRun(
            version, "quarantine", max_videos, max_comments, by_endpoint=True
        )
        run.store(affected_requests, landed_calls, batch_ids)
        version.batches.update(dict.fromkeys(batch_ids, STORED))

    combined = union_all([requests, responses])
    return start_stream(
        combined,
        lake,
        "harvest",
        harvest_micro_batch,
        every,
        lambda: load_new_lake_commits(lake, warehouse),
    )


def _append_landed_calls(version: Version, calls: DataFrame) -> None:
    """Append to ``landed_calls``, partitioned by endpoint. Unknown endpoints go to partition 0."""
    partition_id = F.array_position(F.lit(_SECTION_ENDPOINTS), F.col("endpoint")).cast(
        "int"
    )
    if version.create_tables({"landed_calls": _LANDED_SCHEMA}) and version.folders(
        "landed_calls"
    ):
        # Migrate calls written without ``section`` once, as Spark can't mix partition layouts.
        legacy_calls = version.read("landed_calls", RESPONSE_SCHEMA)
        version.replace_all(
            {"landed_calls": legacy_calls.withColumn("section", partition_id)}
        )
    version.append("landed_calls", calls.withColumn("section", partition_id))


def _read_landed_calls(version: Version) -> DataFrame:
    """Read ``landed_calls``, deriving ``endpoint`` from ``section`` to enable partition pruning."""
    endpoint = F.get(F.lit(_SECTION_ENDPOINTS), F.col("section") - 1)
    calls = version.read("landed_calls", _LANDED_SCHEMA)
    return calls.withColumn("endpoint", endpoint).drop("section")


def load_new_lake_commits(lake: Lake, warehouse: Warehouse) -> None:
    """Load the records from all unprocessed lake commits in a single warehouse commit."""
    version = warehouse.current()
    latest_commit = lake.current().number
    last_loaded_commit = version.counters.get(_LAKE_COMMIT_OFFSET_KEY, 0)
    if last_loaded_commit == latest_commit:
        return
    all_records = lake.tables()
    new_records = lake.tables(after_commit=last_loaded_commit)
    playlists = all_records.in_batches(collect_batch_ids(new_records.videos)).playlists
    candidates = build_load_candidates(
        new_records,
        prefilter_by_keys(playlists, new_records.videos.select("channel_id")),
    )

    def load_entity(entity: Entity) -> DataFrame:
        # Video ids are available without computing the join to playlists.
        ids = new_records.videos.select("video_id") if entity is VIDEO else None
        return upsert_earliest_rows(
            version, entity, candidates[entity], "channel_id", ids
        )

    *_, new_video_ids = run_concurrently(
        lake.spark, load_entity, [CHANNEL, PLAYLIST, VIDEO]
    )

    ready_keys = checkpoint(
        filter_by_keys(version.read("waiting_comments", _PENDING_SCHEMA), new_video_ids)
    )
    deferred = _read_comments_as_of(lake, last_loaded_commit).filter(
        F.col("batch_id").isin(collect_batch_ids(ready_keys))
    )
    deferred = filter_by_keys(deferred, ready_keys.select("record_id", "video_id"))
    videos = prefilter_by_keys(
        version.read(VIDEO.table, "video_id string"),
        new_records.comments.select("video_id"),
    )
    videos = videos.withColumn("has_video", F.lit(True))
    incoming = lookup(new_records.comments, videos, ["video_id"], "left")
    comments = checkpoint(
        incoming.unionByName(deferred.withColumn("has_video", F.lit(True)))
    )
    upsert_earliest_rows(version, COMMENT, comments.filter("has_video"), "video_id")
    pending_keys = comments.filter(F.isnull("has_video")).select(
        column_names(_PENDING_SCHEMA)
    )
    version.append("waiting_comments", pending_keys)
    version.counters[_LAKE_COMMIT_OFFSET_KEY] = latest_commit
    version.commit()


def _read_comments_as_of(lake: Lake, commit_no: int) -> DataFrame:
    """Read the lake's comment records as of ``commit_no``, skipping files from later commits."""
    records = lake.current().read(
        COMMENT.table, f"{COMMENT.lake_schema}, commit_no int"
    )
    return records.filter(
        F.isnull("commit_no") | (F.col("commit_no") <= commit_no)
    ).drop("commit_no")


def waiting_comments(warehouse: Warehouse) -> DataFrame:
    """Return the keys of the lake's comment records whose video has not been loaded yet."""
    pending_keys = warehouse.current().read("waiting_comments", _PENDING_SCHEMA)
    return lookup(
        pending_keys,
        warehouse.tables().videos.select("video_id"),
        ["video_id"],
        "left_anti",
    )
