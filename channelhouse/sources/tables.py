"""Read a data directory containing one ``<table>.parquet`` file or directory per table.

The directory may instead contain the ``lake/`` and ``warehouse/`` written by this package's jobs.
Schemas are explicit, so opening a table triggers no Spark job and schema drift can't change a type.
"""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.model import REQUEST_SCHEMA, RESPONSE_SCHEMA, RETRY_SCHEMA, Tables
from channelhouse.sources.lake import Lake
from channelhouse.sources.warehouse import Warehouse


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``channel_requests``: the channels requested in each batch."""
    return _read(spark, data_dir, "channel_requests", REQUEST_SCHEMA)


def response_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``responses``: one row per landed API call."""
    return _read(spark, data_dir, "responses", RESPONSE_SCHEMA)


def read_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``retry_responses``: one row per retry attempt of an API call."""
    return _read(spark, data_dir, "retry_responses", RETRY_SCHEMA)


def read_lake_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the lake from ``lake/``, falling back to the ``lake_<table>`` Parquet tables."""
    lake = Lake(spark, f"{data_dir}/lake")
    if lake.exists():
        return lake.tables()
    return Tables(lambda e: _read(spark, data_dir, f"lake_{e.table}", e.lake_schema))


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the warehouse from ``warehouse/``, falling back to the ``wh_<table>`` Parquet tables."""
    warehouse = Warehouse(spark, f"{data_dir}/warehouse")
    if warehouse.exists():
        return warehouse.tables()
    return Tables(lambda e: _read(spark, data_dir, f"wh_{e.table}", e.warehouse_schema))
