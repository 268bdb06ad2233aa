"""A directory of Parquet tables with atomic multi-table commits.

Spark commits one table at a time, but a batch must appear in four tables atomically. Each write
therefore goes to a new directory, and a small JSON commit marker, written last, lists the active
directories::

    <root>/videos/write_id=00000002-5d1c9a7e/batch_id=b20240304/part-....parquet
    <root>/_commits/00000002.json

A run that fails before writing its marker leaves no visible changes and can be safely retried.
Nothing is overwritten or deleted; ``Store.unused_paths`` lists the paths that can be cleaned up.
A store supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelhouse.functions.arithmetic import decimal_sum
from channelhouse.model import column_names
from channelhouse.session import run_concurrently

log = logging.getLogger(__name__)

STORED = "stored"
# Partition columns and their types. A table is partitioned by whichever of these it has.
PARTITION_COLUMNS = {"batch_id": "string", "section": "int"}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This run's writes are not visible, and it can be retried."""


class Store:
    """Versioned tables under ``root``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the store has a commit log."""
        return self._files.exists(self._path("_commits"))

    def current(self) -> Version:
        """Return the latest committed version, for reading or as the base of the next commit."""
        markers = self._files.globStatus(self._path("_commits/*.json"))
        if not markers:
            return Version(self)
        stream = self._files.open(markers[-1].getPath())
        try:
            return Version(self, **json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted paths, which can be deleted while no job is running."""
        version, unused = self.current(), []
        for status in self._files.globStatus(self._path("*/write_id=*")):
            table = status.getPath().getParent().getName()
            write_id = status.getPath().getName().removeprefix("write_id=")
            parts = version.parts_by_write(table).get(write_id)
            if not parts:
                unused += version.folders(table, [write_id])
            elif parts != [write_id]:
                unused += version.folders(
                    table, set(self.files_of(table, write_id)) - set(parts)
                )
        return sorted(unused)

    def files_of(self, table: str, write_id: str) -> list[str]:
        """List a write's data files as relative paths starting with the write id."""
        reader = self.spark.read.schema("write_id string").option(
            "recursiveFileLookup", True
        )
        files = reader.parquet(f"{self.root}/{table}/write_id={write_id}").inputFiles()
        return sorted(map(part_name, files))

    def columns_of(self, table: str, write_id: str) -> list[str]:
        """Read a write's column names from one Parquet footer; empty if it has no files."""
        files = self.files_of(table, write_id)
        if not files:
            return []
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        path = self._path(f"{table}/write_id={files[0]}")
        source = parquet.util.HadoopInputFile.fromPath(
            path, self.spark._jsc.hadoopConfiguration()
        )
        reader = parquet.ParquetFileReader.open(source)
        try:
            return [
                column.getName()
                for column in reader.getFileMetaData().getSchema().getFields()
            ]
        finally:
            reader.close()

    def bytes_of(self, table: str, write_id: str) -> int:
        """Return the size of a write's directory in bytes."""
        return self._files.getContentSummary(
            self._path(f"{table}/write_id={write_id}")
        ).getLength()

    def write_marker(self, commit_no: int, state: Mapping[str, object]) -> None:
        """Publish a commit marker, using a rename so that readers never see a partial file."""
        temp_path = self._path(f"_commits/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps({"number": commit_no, **state}).encode())
        finally:
            stream.close()
        marker_path = self._path(f"_commits/{commit_no:08d}.json")
        if self._files.exists(marker_path) or not self._files.rename(
            temp_path, marker_path
        ):
            raise ConcurrentWriteError(
                f"commit {commit_no} of {self.root} was made by another writer"
            )

    def _path(self, relative_path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{relative_path}")


@dataclass
class Version:
    """A snapshot of a store. It reads its own writes; others see them only after ``commit``.

    ``schemas`` holds the schema of each created table and ``writes`` each table's write ids; a
    write with deleted rows is listed by its remaining files. ``batches`` holds the status of each
    batch, and ``inputs`` the fingerprint of its input when it was processed. ``counters`` holds
    progress that must be committed atomically with the data.
    """

    store: Store
    number: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    writes: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    def create_tables(self, schemas: Mapping[str, str]) -> bool:
        """Create any missing tables and return whether any were created.

        Raises ``ValueError`` on a schema mismatch, such as when a lake is opened as a warehouse.
        """
        missing_tables = schemas.keys() - self.schemas.keys()
        for table, schema in schemas.items():
            if self.schemas.setdefault(table, schema) != schema:
                raise ValueError(
                    f"{self.store.root}/{table} has other columns than {schema}"
                )
        return bool(missing_tables)

    def folders(self, table: str, writes: Collection[str] | None = None) -> list[str]:
        """Return the paths of a table, or of the given writes, for use with any Parquet reader."""
        writes = self.writes.get(table, []) if writes is None else writes
        return [f"{self.store.root}/{table}/write_id={write}" for write in writes]

    def parts_by_write(self, table: str) -> dict[str, list[str]]:
        """Map each write id to its entries in ``writes``: the id itself or its remaining files."""
        parts = {}
        for part in self.writes.get(table, []):
            parts.setdefault(part.partition("/")[0], []).append(part)
        return parts

    def read(
        self, table: str, schema: str, writes: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or the given writes, with an explicit schema.

        Include ``stored_in string`` in the schema to get each row's source file path. A table that
        was never written is read as an empty DataFrame.
        """
        spark = self.store.spark
        paths = self.folders(table, writes)
        if not paths:
            nulls = [
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(schema)
            ]
            return spark.range(1).select(nulls).limit(0)
        reader = spark.read.schema(schema).option(
            "basePath", f"{self.store.root}/{table}"
        )
        df = reader.parquet(*paths)
        if "stored_in" in df.columns:
            df = df.withColumn("stored_in", F.col("_metadata.file_path"))
        df = df.select(column_names(schema))
        # Partition paths don't distinguish '' from null, and batch ids are never null.
        return df.fillna({"batch_id": ""}) if "batch_id" in df.columns else df

    def new_write(self, table: str) -> str:
        """Register a write and return its id. The caller must populate it before any read."""
        write_id = f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self.writes.setdefault(table, []).append(write_id)
        return write_id

    def append(self, table: str, df: DataFrame) -> str:
        """Append to a table, partitioned by any ``PARTITION_COLUMNS``, and return the write id."""
        write_id = self.new_write(table)
        partition_cols = [name for name in PARTITION_COLUMNS if name in df.columns]
        df.write.partitionBy(partition_cols).parquet(*self.folders(table, [write_id]))
        return write_id

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Append to several tables concurrently and return each table's write id."""
        names = list(tables)
        write_ids = run_concurrently(
            self.store.spark, lambda name: self.append(name, tables[name]), names
        )
        return dict(zip(names, write_ids))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables. The new data may be derived from their current contents."""
        self.writes.update(
            {table: [write_id] for table, write_id in self.append_all(tables).items()}
        )

    def retire(self, table: str, writes: Collection[str]) -> None:
        """Logically remove the given writes from a table without deleting their files."""
        retired = set(writes)
        self.writes[table] = [
            write for write in self.writes[table] if write not in retired
        ]

    def commit(self, batch_ids: Collection[str] = ()) -> None:
        """Atomically publish all writes and mark ``batch_ids`` as stored."""
        self.batches.update(dict.fromkeys(batch_ids, STORED))
        persisted_fields = ("schemas", "writes", "batches", "inputs", "counters")
        state = {name: getattr(self, name) for name in persisted_fields}
        self.store.write_marker(self.number + 1, state)
        self.number += 1
        log.info(
            "commit %d of %s, with batches %s",
            self.number,
            self.store.root,
            list(batch_ids),
        )


def part_name(file_uri: str) -> str:
    """Convert a data file URI to the relative path used in ``Version.writes``."""
    return unquote(file_uri).rpartition("/write_id=")[2]


def find_pending_batches(
    keys: DataFrame,
    processed: Mapping[str, str],
    batch_ids: Collection[str] | None = None,
) -> dict[str, str]:
    """Map each new or changed batch id, in sorted order, to a fingerprint of its ``keys``.

    ``processed`` holds the fingerprints from the last run, so a late-arriving row makes a processed
    batch pending again. If ``batch_ids`` is given, only those batches are checked. Batches with no
    rows are omitted.
    """
    if batch_ids is not None:
        keys = keys.filter(F.col("batch_id").isin(*batch_ids))
    checksums = keys.groupBy("batch_id").agg(
        decimal_sum(F.xxhash64(*keys.columns)).cast("string")
    )
    return {
        batch_id: checksum
        for batch_id, checksum in sorted(checksums.collect())
        if processed.get(batch_id) != checksum
    }
