"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from the catalog, so these functions register a table just long
enough to write or resolve the directory. The table is external, so dropping it deletes no files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.scratch import new_scratch_path, qualify_path


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per non-empty bucket."""
    spark = df.sparkSession
    writer = df.write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=qualify_path(spark, path), compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same ``key`` and ``buckets``."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name).select("*")


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``staged_table``, but later joins, aggregations and windows on ``key`` don't shuffle."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    buckets = get_shuffle_partitions(spark)
    write_bucketed(df, path, key, buckets)
    return read_bucketed(spark, path, df.schema.toNullable().toDDL(), key, buckets)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
