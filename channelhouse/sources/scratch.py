"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="channelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a reliable checkpoint for reuse by multiple downstream steps."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged_table(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but materialized as Parquet, optionally partitioned on column ``by``.

    This enables column pruning and gives the optimizer the actual size instead of a propagated
    estimate, which grows without bound in iterative joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)
