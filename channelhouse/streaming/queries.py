"""Replay tables from a data directory through each streaming job and return its output table.

The data directory is never modified. Each run writes to new directories under
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.model import COMMENT, VIDEO
from channelhouse.plans.queries import copy_warehouse
from channelhouse.sources.lake import Lake
from channelhouse.sources.scratch import new_scratch_path
from channelhouse.sources.store import Store
from channelhouse.sources.tables import (
    read_lake_tables,
    read_requests,
    response_table,
    read_warehouse_tables,
)
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming import extraction
from channelhouse.streaming.bursts import read_bursts, start_bursts
from channelhouse.streaming.call_health import CALL_HEALTH, start_call_health
from channelhouse.streaming.channel_totals import (
    CHANNEL_TOTALS,
    SNAPSHOT_COLUMNS,
    start_channel_totals,
)
from channelhouse.streaming.comment_load import (
    start_comment_load,
    read_streamed_comments,
)
from channelhouse.streaming.daily_comments import DAILY_COMMENTS, start_daily_comments
from channelhouse.streaming.harvest import start_harvest
from channelhouse.streaming.runner import replay


def stream_video_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the videos extracted to the lake."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    responses = replay(response_table(spark, data_dir))
    extraction.start_video_extraction(responses, lake).awaitTermination()
    return extraction.read_extracted_videos(lake)


def stream_comment_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the comments extracted to the lake."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    responses = replay(response_table(spark, data_dir))
    extraction.start_comment_extraction(responses, lake).awaitTermination()
    return extraction.read_released_comments(lake)


def stream_harvest_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and responses into a new warehouse and return its rows."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    requests = read_requests(spark, data_dir)
    responses = response_table(spark, data_dir)
    start_harvest(
        replay(requests), replay(responses), lake, warehouse
    ).awaitTermination()
    return warehouse.tables().inventory()


def stream_comment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lake comments and return those added to the warehouse."""
    warehouse = copy_warehouse(spark, data_dir, [VIDEO, COMMENT])
    start_comment_load(
        replay(read_lake_tables(spark, data_dir).comments), warehouse
    ).awaitTermination()
    return read_streamed_comments(warehouse)


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all video snapshots and return the aggregates for each channel."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    snapshots = read_lake_tables(spark, data_dir).videos.select(
        "video_id", *SNAPSHOT_COLUMNS
    )
    start_channel_totals(replay(snapshots), store).awaitTermination()
    return CHANNEL_TOTALS.read(store.current())


def stream_daily_channel_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all comments and return comment and commenter counts per channel and day."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    warehouse = read_warehouse_tables(spark, data_dir)
    comments = warehouse.comments.drop("comment_text", "batch_id")
    start_daily_comments(replay(comments), lambda: warehouse, store).awaitTermination()
    return DAILY_COMMENTS.read(store.current())


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return call and failure counts per endpoint and hour."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    start_call_health(replay(response_table(spark, data_dir)), store).awaitTermination()
    return CALL_HEALTH.read(store.current())


def stream_discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all comments and return the discussion bursts for each video."""
    store = Store(spark, new_scratch_path(spark, "summaries"))
    comments = read_warehouse_tables(spark, data_dir).comments
    comment_times = comments.select("video_id", "comment_published_date")
    start_bursts(replay(comment_times), store).awaitTermination()
    return read_bursts(store)
