"""Extract videos and comments into the lake from a stream of API responses.

Each job tracks processed calls in a narrow state table, so duplicates are dropped no matter how
late they arrive. Calls are scoped to a batch, so only the state for the incoming batches is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.extraction.endpoints import (
    COMMENT_THREADS,
    MAX_COMMENTS,
    VIDEOS,
    Endpoint,
)
from channelhouse.extraction.records import (
    THREAD_COLUMNS,
    flatten_comments,
    flatten_videos,
)
from channelhouse.model import (
    COMMENT,
    VIDEO,
    VIDEO_BATCH_KEY,
    Entity,
    collect_batch_ids,
    column_names,
    union_all,
)
from channelhouse.sources.lake import Lake, next_record_id, write_records
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import Version
from channelhouse.streaming.runner import start_stream

_VIDEO_CALL_SCHEMA = "batch_id string, video_id string"
# ``video_name`` is only set for calls to the videos endpoint that returned a valid item.
_PAIRED_CALL_SCHEMA = f"{_VIDEO_CALL_SCHEMA}, is_video boolean, video_name string"
_THREAD_SCHEMA = f"{COMMENT.lake_schema}, pos int"


def start_video_extraction(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append valid videos to the lake and quarantine invalid ones.

    A videos call does not identify the channel that listed the video, so ``channel_id`` is null in
    these records. Use ``streaming.harvest`` for videos that join to a channel in the warehouse.
    """

    def write_videos(micro_batch: DataFrame, version: Version) -> None:
        incoming = _with_record_ids(flatten_videos(micro_batch), version)
        seen_calls = version.read("seen_video_calls", _VIDEO_CALL_SCHEMA)
        seen_calls = seen_calls.filter(
            F.col("batch_id").isin(collect_batch_ids(incoming))
        )
        new_videos = incoming.join(seen_calls, VIDEO_BATCH_KEY, "left_anti")
        new_videos = new_videos.withColumn("channel_id", F.lit(None).cast("string"))
        tables = {
            VIDEO.table: new_videos.filter(F.isnull("reject_reason")).select(
                VIDEO.lake_columns
            ),
            "quarantine": _select_rejects(new_videos, VIDEO, "video_id"),
            "seen_video_calls": new_videos.select(VIDEO_BATCH_KEY),
        }
        write_records(version, tables)

    calls = _filter_first_pages(responses, VIDEOS)
    return start_stream(calls, lake, "video_extraction", write_videos, every)


def read_extracted_videos(lake: Lake) -> DataFrame:
    """Return the videos in the lake with their batch ids."""
    return lake.tables().videos.select(
        "batch_id", "video_id", *VIDEO.value_columns, "tags"
    )


def start_comment_extraction(
    responses: DataFrame,
    lake: Lake,
    every: str | None = None,
    max_comments: int = MAX_COMMENTS,
) -> StreamingQuery:
    """Write each valid comment thread to the lake once its valid video arrives in the same batch.

    The two calls can arrive in either order. Both are deduplicated, so a thread is written exactly
    once: immediately if its video has been seen, otherwise when the video arrives.
    """

    def write_comments(micro_batch: DataFrame, version: Version) -> None:
        valid_name = F.when(F.isnull("reject_reason"), F.col("video_name")).alias(
            "video_name"
        )
        videos = flatten_videos(micro_batch).select(*VIDEO_BATCH_KEY, "pos", valid_name)
        threads = flatten_comments(micro_batch, max_comments)
        combined = union_all(
            df.withColumn("is_video", F.lit(df is videos)) for df in (videos, threads)
        )
        _release_comments(_with_record_ids(combined, version), version)

    calls = _filter_first_pages(responses, VIDEOS, COMMENT_THREADS)
    return start_stream(calls, lake, "comment_extraction", write_comments, every)


def _release_comments(incoming: DataFrame, version: Version) -> None:
    batch_filter = F.col("batch_id").isin(collect_batch_ids(incoming))
    seen_calls = version.read("paired_calls", _PAIRED_CALL_SCHEMA).filter(batch_filter)
    pending_threads = version.read("waiting_threads", _THREAD_SCHEMA).filter(
        batch_filter
    )
    new_records = checkpoint(
        incoming.join(seen_calls, [*VIDEO_BATCH_KEY, "is_video"], "left_anti")
    )

    new_calls = new_records.filter(F.col("pos") == 0).select(seen_calls.columns)
    new_videos = new_calls.drop("is_video").dropna()
    all_videos = seen_calls.drop("is_video").dropna().unionByName(new_videos)
    threads = new_records.filter(~F.col("is_video"))
    valid_threads = threads.filter(F.isnull("reject_reason")).select(
        column_names(_THREAD_SCHEMA)
    )
    matched_threads = [
        valid_threads.join(all_videos, VIDEO_BATCH_KEY),
        pending_threads.join(new_videos, VIDEO_BATCH_KEY),
    ]
    tables = {
        COMMENT.table: union_all(matched_threads),
        "quarantine": _select_rejects(
            threads, COMMENT, "video_id", "comment_id", "pos"
        ),
        "paired_calls": new_calls,
        "waiting_threads": valid_threads.join(all_videos, VIDEO_BATCH_KEY, "left_anti"),
    }
    write_records(version, tables)


def read_released_comments(lake: Lake) -> DataFrame:
    """Return the comments in the lake with their position in the page and their video name."""
    comments = lake.current().read(
        COMMENT.table, f"{_THREAD_SCHEMA}, video_name string"
    )
    return comments.select("batch_id", "video_id", "pos", *THREAD_COLUMNS, "video_name")


def _filter_first_pages(responses: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Keep the first page of each call to the given endpoints.

    Apply this to the stream itself: a filter on a micro-batch is not pushed down to the file scan.
    """
    endpoint_names = [endpoint.name for endpoint in endpoints]
    return responses.filter(
        F.col("endpoint").isin(endpoint_names) & (F.col("page_no") == 0)
    )


def _select_rejects(records: DataFrame, entity: Entity, *id_columns: str) -> DataFrame:
    rejected = records.filter(F.isnotnull("reject_reason"))
    return rejected.select(
        "batch_id", F.lit(entity.name).alias("entity"), *id_columns, "reject_reason"
    )


def _with_record_ids(records: DataFrame, version: Version) -> DataFrame:
    """Checkpoint the records and assign ids starting at the lake's next available ``record_id``.

    ``monotonically_increasing_id`` spaces partitions 2**33 apart, which would exhaust the id range
    in a long-running stream. Interleaving the partitions keeps the ids compact.
    """
    indexed = checkpoint(records.withColumn("row_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("row_id", 33)
    row_index = F.col("row_id").bitwiseAND(2**33 - 1)
    offset = row_index * indexed.rdd.getNumPartitions() + partition_id
    return indexed.withColumn("record_id", next_record_id(version) + offset).drop(
        "row_id"
    )
