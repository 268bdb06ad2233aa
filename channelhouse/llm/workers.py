"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from channelhouse.llm.columns import text_or_empty
from channelhouse.sources.scratch import new_scratch_path, qualify_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
BATCH_BYTES = 4 * 2**20
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from a zip or already shipped."""
    sc = spark.sparkContext
    zip_name = f"{PACKAGE_DIR.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if PACKAGE_DIR.is_dir() and not any(
            path.endswith(zip_name) for path in sc.listFiles
        ):
            zip_path = qualify_path(
                spark, f"{new_scratch_path(spark, 'code')}/{zip_name}"
            )
            _write_package(spark, zip_path)
            sc.addPyFile(zip_path)


def _write_package(spark: SparkSession, zip_path: str) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(zip_path)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()


def apply_text_udf(
    spark: SparkSession, func: Callable, return_type: str, *extra_cols: Column
) -> Column:
    """Return a column that applies ``func`` to ``text`` as UTF-8 bytes and to ``extra_cols``.

    Only these columns are serialized to Python. The UDF is marked nondeterministic to prevent the
    optimizer from evaluating it again in a filter on its result.
    """
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return udf(text_or_empty().cast("binary"), *extra_cols)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of row dicts, buffering only a few megabytes."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in chunk_by_size(
            func(_iter_row_dicts(batches)), _estimate_bytes, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_batches(df, apply, schema)


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Yield consecutive chunks of up to ``max_size``. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if chunk and chunk_size + item_size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    if chunk:
        yield chunk


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-slice batches sorted by an integer ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _estimate_bytes(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return 32 + len(value)
    if isinstance(value, (dict, list)):
        return 32 + sum(
            map(_estimate_bytes, value.values() if isinstance(value, dict) else value)
        )
    return 32
