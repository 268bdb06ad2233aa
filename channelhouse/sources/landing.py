"""The landing zone: one JSON line per API call, under ``batch_id=<batch>/endpoint=<endpoint>/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.model import RESPONSE_SCHEMA

# Spark's default format would truncate ``fetched_at`` to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_responses(responses: DataFrame, path: str) -> None:
    """Append responses to a landing directory. Repeated calls are deduplicated downstream."""
    writer = responses.write.partitionBy("batch_id", "endpoint")
    writer.option("timestampNTZFormat", _TIME_FORMAT).json(path, mode="append")


def read_landed(
    spark: SparkSession,
    path: str,
    batch_id: str | None = None,
    endpoint: str | None = None,
) -> DataFrame:
    """Read landed responses, pruning partitions by ``batch_id`` and ``endpoint`` if given."""
    responses = spark.read.schema(RESPONSE_SCHEMA).json(path, mode="FAILFAST")
    # Partition paths don't distinguish '' from null, and neither column is ever null.
    responses = responses.fillna("", ["batch_id", "endpoint"])
    if batch_id is not None:
        responses = responses.filter(F.col("batch_id") == batch_id)
    if endpoint is not None:
        responses = responses.filter(F.col("endpoint") == endpoint)
    return responses
