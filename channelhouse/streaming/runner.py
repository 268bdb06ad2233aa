"""Write a stream to a store with exactly-once processing of each micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from channelhouse.sources.rewrite import compact_writes
from channelhouse.sources.scratch import new_scratch_path
from channelhouse.sources.store import Store, Version


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, Version], None],
    every: str | None = None,
    after_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler`` and commits its writes.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such
    as ``"5 minutes"``. The checkpoint is kept in the store, so a restarted query resumes where it
    left off. Each commit records the epoch id, so a micro-batch replayed by Spark is not applied
    twice, although ``after_commit`` is called again.

    Each micro-batch is staged and read back in the store's own session. This computes it only once
    and lets ``handler`` use adaptive query execution, which stateful streams disable.
    """
    next_epoch_key = f"increments_of_{name}"

    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        staging_path = new_scratch_path(store.spark, "increment")
        version = store.current()
        micro_batch.write.parquet(staging_path)
        if epoch_id >= version.counters.get(next_epoch_key, 0):
            handler(
                store.spark.read.schema(micro_batch.schema).parquet(staging_path),
                version,
            )
            for table in list(version.writes):
                compact_writes(version, table)
            version.counters[next_epoch_key] = epoch_id + 1
            version.commit()
        after_commit()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_micro_batch
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_trigger: int = 1000,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving in a directory as a stream with an explicit schema.

    This overrides Spark's defaults, which would skip files more than a week older than the newest
    one and parse malformed lines as rows of nulls.
    """
    options = {
        "maxFilesPerTrigger": files_per_trigger,
        "maxFileAge": "9999d",
        "mode": "FAILFAST",
    }
    return spark.readStream.schema(schema).load(path, format=file_format, **options)


def replay(df: DataFrame, num_micro_batches: int = 3) -> DataFrame:
    """Stream a static DataFrame in about ``num_micro_batches`` micro-batches to backfill a job."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "replay")
    partition_id = F.floor(F.rand(seed=0) * num_micro_batches)
    df.withColumn("replay_part", partition_id).write.partitionBy("replay_part").parquet(
        staging_path
    )
    num_files = len(spark.read.schema(df.schema).parquet(staging_path).inputFiles())
    files_per_trigger = max(math.ceil(num_files / num_micro_batches), 1)
    return read_file_stream(spark, staging_path, df.schema, files_per_trigger).select(
        df.columns
    )
