"""Load steps and audits for the lake and warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.loading import keys, quality
from channelhouse.loading.shape import to_warehouse_rows
from channelhouse.model import CHANNEL, COMMENT, PLAYLIST, VIDEO
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables


def load_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel records in the warehouse schema, before key validation."""
    return to_warehouse_rows(read_lake_tables(spark, data_dir), CHANNEL)


def load_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist records in the warehouse schema, with one sentinel id per channel."""
    return to_warehouse_rows(read_lake_tables(spark, data_dir), PLAYLIST)


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video records in the warehouse schema, linked to their channel's playlist."""
    return to_warehouse_rows(read_lake_tables(spark, data_dir), VIDEO)


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment records in the warehouse schema, before key validation."""
    return to_warehouse_rows(read_lake_tables(spark, data_dir), COMMENT)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, duplicate and already loaded ids in each pending batch."""
    lake = read_lake_tables(spark, data_dir)
    warehouse = read_warehouse_tables(spark, data_dir)
    return keys.primary_key_violations(lake, warehouse)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists and comments in each pending batch that would be orphaned."""
    lake = read_lake_tables(spark, data_dir)
    warehouse = read_warehouse_tables(spark, data_dir)
    return keys.foreign_key_violations(lake, warehouse)


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lake values that are too large for INT, VARCHAR(255) or TEXT columns."""
    return quality.column_limit_violations(read_lake_tables(spark, data_dir))


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that are missing, extra or stale in the warehouse compared with the lake."""
    return quality.reconcile(
        read_lake_tables(spark, data_dir), read_warehouse_tables(spark, data_dir)
    )


def warehouse_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse rows that can't be joined to a channel, and where the key chain breaks."""
    return keys.find_broken_links(read_warehouse_tables(spark, data_dir))
