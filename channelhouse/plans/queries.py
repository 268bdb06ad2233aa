"""Run the batch jobs on the tables in a data directory and return their output.

The data directory is read-only. Each run writes to new directories under ``spark.checkpoint.dir``,
so it acts as a dry run that does not modify a real lake or warehouse.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.extraction.requests import count_rejects_by_reason
from channelhouse.loading.keys import ENTITY_KEY, get_candidate_keys
from channelhouse.model import (
    CHANNEL,
    ENTITIES,
    VIDEO,
    Entity,
    Tables,
    collect_batch_ids,
    union_all,
)
from channelhouse.plans import compact, history, publish, refresh
from channelhouse.plans.end_to_end import run_all
from channelhouse.plans.harvest import harvest
from channelhouse.plans.load import load, load_selected_channels, load_tally
from channelhouse.reports.menu import REPORTS
from channelhouse.reports.standard import CI_AI_COLLATION
from channelhouse.sources.lake import Lake
from channelhouse.sources.scratch import new_scratch_path
from channelhouse.sources.store import Store
from channelhouse.sources.tables import (
    read_lake_tables,
    read_requests,
    response_table,
    read_retries,
    read_warehouse_tables,
)
from channelhouse.sources.warehouse import Warehouse


def copy_warehouse(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Warehouse:
    """Create a scratch warehouse with a copy of the data directory's warehouse tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.restore(read_warehouse_tables(spark, data_dir), entities)
    return warehouse


def _build_harvested_lake(spark: SparkSession, data_dir: str, on_error: str) -> Lake:
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    requests_df = read_requests(spark, data_dir)
    responses_df = response_table(spark, data_dir)
    harvest(requests_df, responses_df, lake, on_error=on_error)
    return lake


def _build_loaded_warehouse(
    spark: SparkSession, data_dir: str, on_conflict: str
) -> Warehouse:
    warehouse = copy_warehouse(spark, data_dir)
    load(read_lake_tables(spark, data_dir), warehouse, on_conflict=on_conflict)
    return warehouse


def harvest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest with invalid records quarantined and return one row per stored record."""
    return _build_harvested_lake(spark, data_dir, "quarantine").inventory()


def harvest_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest each request atomically and return one row per request."""
    return _build_harvested_lake(spark, data_dir, "refuse_request").request_log()


def lake_after_strict_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest each request atomically and return one row per stored record."""
    return _build_harvested_lake(spark, data_dir, "refuse_request").inventory()


def harvest_after_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest, backfill the lake from retried API calls, and return one row per stored record."""
    lake = _build_harvested_lake(spark, data_dir, "quarantine")
    initial_df = lake.inventory()
    initial_commit = lake.current().number
    requests_df = read_requests(spark, data_dir)
    responses_df = response_table(spark, data_dir)
    harvest(
        requests_df,
        responses_df,
        lake,
        retries=read_retries(spark, data_dir),
        on_error="quarantine",
    )
    recovered_df = lake.inventory(after_commit=initial_commit).withColumn(
        "recovered", F.lit(True)
    )
    return initial_df.withColumn("recovered", F.lit(False)).union(recovered_df)


def harvest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected records and affected channels per reason, including child records."""
    return count_rejects_by_reason(
        read_requests(spark, data_dir), response_table(spark, data_dir)
    )


def lake_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lake tables to a new lake, batch by batch, and read its videos back."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.append(read_lake_tables(spark, data_dir))
    return lake.read(VIDEO)


def migrate_strict_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch atomically and return one row per batch."""
    return _build_loaded_warehouse(spark, data_dir, "refuse_batch").batch_log()


def warehouse_after_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch atomically and return the resulting warehouse rows."""
    return _build_loaded_warehouse(spark, data_dir, "refuse_batch").tables().inventory()


def migrate_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each channel of each batch atomically and return one row per batch and channel."""
    return (
        _build_loaded_warehouse(spark, data_dir, "refuse_channel")
        .channel_log()
        .drop("reason")
    )


def migrate_chosen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the requested channels, each atomically, and return the inserted rows."""
    warehouse = copy_warehouse(spark, data_dir)
    load_selected_channels(
        read_lake_tables(spark, data_dir), warehouse, read_requests(spark, data_dir)
    )
    entity_channels_df = warehouse.load_log().select(*ENTITY_KEY, "channel_id")
    inserted_df = warehouse.tables().inventory().join(entity_channels_df, ENTITY_KEY)
    return inserted_df.select(
        "entity", "id", "parent_id", "name", "channel_id", "batch_id"
    )


def migrate_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records, skipping existing keys and orphans, and return the resulting warehouse rows."""
    return _build_loaded_warehouse(spark, data_dir, "skip").tables().inventory()


def migrate_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the last batch's videos are written, then restart it to test recovery.

    Returns each batch's record counts by outcome, which must match those of an uninterrupted run.
    """

    def interrupt_after_videos(entity: Entity) -> None:
        if entity is VIDEO:
            raise InterruptedError

    lake = read_lake_tables(spark, data_dir)
    warehouse_path = new_scratch_path(spark, "warehouse")
    earlier_batch_ids = collect_batch_ids(get_candidate_keys(lake))[:-1]
    load(lake, Warehouse(spark, warehouse_path), earlier_batch_ids, on_conflict="skip")
    with suppress(InterruptedError):
        load(
            lake,
            Warehouse(spark, warehouse_path),
            on_conflict="skip",
            on_table_written=interrupt_after_videos,
        )
    resumed_warehouse = Warehouse(spark, warehouse_path)
    load(lake, resumed_warehouse, on_conflict="skip")
    return load_tally(resumed_warehouse)


def upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert channels from the lake and return every channel with its outcome."""
    warehouse = copy_warehouse(spark, data_dir, [CHANNEL])
    refresh.upsert(read_lake_tables(spark, data_dir), warehouse, CHANNEL)
    return refresh.read_refresh_outcomes(warehouse, CHANNEL)


def upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert videos from the lake and return every video with its outcome."""
    warehouse = copy_warehouse(spark, data_dir, [VIDEO])
    refresh.upsert(read_lake_tables(spark, data_dir), warehouse, VIDEO)
    return refresh.read_refresh_outcomes(warehouse, VIDEO)


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel history from the older batches, then merge the newer ones into it."""
    store = Store(spark, new_scratch_path(spark, "history"))
    channels_df = read_lake_tables(spark, data_dir).channels
    batch_ids = collect_batch_ids(channels_df)
    history.merge_history(channels_df, store, batch_ids[: len(batch_ids) // 2])
    history.merge_history(channels_df, store)
    return history.read_history(store)


def compact_lake_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's comments and return one row per comment."""
    store = Store(spark, new_scratch_path(spark, "compacted"))
    compact.compact_comments(read_lake_tables(spark, data_dir).comments, store)
    return compact.read_compacted(store)


def publish_folded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four reports grouped by channel name and return the union of their rows.

    Channel names are compared with a case- and accent-insensitive collation.
    """
    store = Store(spark, new_scratch_path(spark, "reports"))
    report_numbers = [report.number for report in REPORTS if report.by_name]
    publish.publish_reports(
        read_warehouse_tables(spark, data_dir), store, report_numbers, CI_AI_COLLATION
    )

    def read_normalized_report(report_number: int) -> DataFrame:
        report_df = publish.read_report(store, report_number)
        channel_col, *video_cols, metric_col = report_df.columns
        return report_df.select(
            F.lit(report_number).alias("report_no"),
            F.col(channel_col).alias("channel_name"),
            (F.col(*video_cols) if video_cols else F.lit(None).cast("string")).alias(
                "video_name"
            ),
            F.col(metric_col).cast("decimal(24,4)").alias("figure"),
        )

    return union_all(map(read_normalized_report, report_numbers))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten reports and return one row per report."""
    store = Store(spark, new_scratch_path(spark, "reports"))
    publish.publish_reports(read_warehouse_tables(spark, data_dir), store)
    return publish.list_published_reports(store)


def responses_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a new lake and warehouse and return the most liked videos."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return run_all(
        read_requests(spark, data_dir), response_table(spark, data_dir), lake, warehouse
    )
