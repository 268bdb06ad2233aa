"""Stream comment records from the lake into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.loading.keys import select_record_keys
from channelhouse.model import COMMENT, VIDEO
from channelhouse.operators.joins import prefilter_by_keys, salted_lookup
from channelhouse.sources.scratch import staged_table
from channelhouse.sources.store import Version
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming.first_rows import PRECEDENCE_FIELDS, upsert_earliest_rows
from channelhouse.streaming.runner import start_stream


def start_comment_load(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load new comments, quarantining records whose id is null or whose video is not loaded.

    ``comment_id`` is unique in the stored table after every micro-batch. As in a batch load,
    deduplication keeps the record with the lowest ``(batch_id, record_id)``, even if it arrives
    last.
    """
    return start_stream(records, warehouse, "comment_load", _load_comments, every)


def _load_comments(increment: DataFrame, version: Version) -> None:
    videos = prefilter_by_keys(
        version.read(VIDEO.table, "video_id string"), increment.select("video_id")
    )
    reject_reason = F.when(F.isnull("comment_id"), "id is null").when(
        F.isnull("has_video"), F.format_string("video %s is not loaded", "video_id")
    )
    videos = videos.withColumn("has_video", F.lit(True))
    joined = salted_lookup(increment, videos, "video_id", "record_id", "left")
    validated = staged_table(joined.withColumn("reason", reject_reason))
    upsert_earliest_rows(version, COMMENT, validated.filter(F.isnull("reason")))
    version.append(
        "quarantine",
        select_record_keys(validated.filter(F.isnotnull("reason")), COMMENT, "reason"),
    )


def read_streamed_comments(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse comments loaded by streaming jobs.

    Files written by batch jobs have no ``turn_key`` column. They are excluded up front because
    Spark would otherwise scan them in full.
    """
    version, streamed_parts = warehouse.current(), []
    for write, parts in version.parts_by_write(COMMENT.table).items():
        if "turn_key" in warehouse.columns_of(COMMENT.table, write):
            streamed_parts += parts
    comments = version.read(
        COMMENT.table,
        f"{COMMENT.warehouse_schema}, {PRECEDENCE_FIELDS}",
        streamed_parts,
    )
    return comments.filter(F.isnotnull("turn_key")).select(COMMENT.warehouse_columns)
