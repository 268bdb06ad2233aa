"""Line deduplication against an LSM-style index of hashes. No Python runs on the executors.

Text is split on ``\\n``; a null or empty text is one empty line. A line's *key* is the line trimmed
of ASCII whitespace, with A-Z lowercased. A key of at least ``min_length`` code points is *owned* by
the first document that contains it. The owner keeps all its lines with that key, and they are
removed from every other document.

Results contain all input rows and columns, plus ``n_lines``, ``dropped_lines`` (zero-based line
numbers) and ``kept_text``. Rows that share a ``doc_id`` count as one document, as do all rows with
a null id, which sort last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    id_sort_key,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from channelhouse.operators.joins import lookup
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.bucketed import read_bucketed, write_bucketed
from channelhouse.sources.scratch import new_scratch_path, staged_table
from channelhouse.sources.store import Store, Version

RUN_SCHEMA = "line_hash binary, owner bigint"


class LineIndex:
    """A persistent index of line hashes under ``root``, used to deduplicate across batches.

    Each batch adds one *run* to level 0: its new hashes, bucketed and sorted. Once a level has
    ``fanout`` runs, they are compacted into one run at the next level. A batch is therefore checked
    against a logarithmic number of runs, each with a sort-merge join that does not shuffle the run.

    ``buckets`` and ``min_length`` are fixed when the index is created. ``buckets`` defaults to the
    session's shuffle partition count; choose it based on the expected final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_length: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.store = Store(spark, root)
        self.fanout = fanout
        requested_settings = {
            "buckets": buckets or get_shuffle_partitions(spark),
            "min_length": min_length,
        }
        self.settings = self.store.current().counters or requested_settings

    def dedup(self, docs: DataFrame, batch: str) -> DataFrame:
        """Drop lines seen in earlier batches or under smaller ids in this one, and index the rest.

        Idempotent: replaying a batch under the same name, e.g. on restart, returns the same result.
        """
        lines = staged_table(_hash_lines(docs, self.settings["min_length"]))
        return _remove_lines(docs, self.add(lines, batch))

    def add(self, lines: DataFrame, batch: str) -> DataFrame:
        """Index a batch of ``line_hash, owner`` rows and return those owned by another document."""
        version = self.store.current()
        if batch not in version.batches:
            self._compact(version)
            line_owners = lines.groupBy("line_hash").agg(F.min("owner").alias("owner"))
            new_hashes = line_owners.repartition(self.settings["buckets"], "line_hash")
            for level, write_ids in version.writes.items():
                for write_id in write_ids:
                    run = self._read(version, level, write_id).select("line_hash")
                    new_hashes = new_hashes.join(
                        run.hint("merge"), "line_hash", "left_anti"
                    )
            version.batches[batch] = self._write(version, _level_name(0), new_hashes)
            version.counters = self.settings
            version.commit()
        # Including the owner in the join key avoids skew from lines that occur in most documents.
        owned_lines = self._read(version, _level_name(0), version.batches[batch])
        return lines.join(owned_lines, ["line_hash", "owner"], "left_anti")

    def runs_per_level(self) -> list[int]:
        """Return the current number of runs at each level."""
        writes = self.store.current().writes
        return [len(writes[_level_name(level_num)]) for level_num in range(len(writes))]

    def _compact(self, version: Version) -> None:
        level_num = 0
        while (
            len(write_ids := version.writes.get(_level_name(level_num), []))
            >= self.fanout
        ):
            merged = self._read(version, _level_name(level_num), write_ids[0])
            for write_id in write_ids[1:]:
                merged = merged.union(
                    self._read(version, _level_name(level_num), write_id)
                )
            merged = merged.repartition(self.settings["buckets"], "line_hash")
            self._write(version, _level_name(level_num + 1), merged)
            version.retire(_level_name(level_num), write_ids)
            level_num += 1

    def _read(self, version: Version, level: str, write_id: str) -> DataFrame:
        (path,) = version.folders(level, [write_id])
        return read_bucketed(
            self.spark, path, RUN_SCHEMA, "line_hash", self.settings["buckets"]
        )

    def _write(self, version: Version, level: str, run: DataFrame) -> str:
        write_id = version.new_write(level)
        write_bucketed(
            run,
            *version.folders(level, [write_id]),
            "line_hash",
            self.settings["buckets"],
        )
        return write_id


def dedup_lines(
    docs: DataFrame, min_length: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Deduplicate lines across a corpus. Each key is owned by the smallest ``doc_id`` that has it.

    Lines are hashed once and added to a new ``LineIndex`` in ``batches`` ascending id ranges. The
    result does not depend on ``batches`` or ``fanout``.
    """
    spark = docs.sparkSession
    quantiles = [batch_id / batches for batch_id in range(batches)]
    boundaries = sorted(
        set(docs.select("doc_id").approxQuantile("doc_id", quantiles, 0.01)[1:])
    )
    batch_col = sum(
        ((F.col("owner") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    lines = staged_table(
        _hash_lines(docs, min_length).withColumn("batch", batch_col), by="batch"
    )

    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_length, fanout)
    duplicates = lines.limit(0)
    for batch_id in range(len(boundaries) + 1):
        batch_duplicates = index.add(
            lines.filter(F.col("batch") == batch_id), str(batch_id)
        )
        duplicates = duplicates.unionByName(batch_duplicates)
    return _remove_lines(docs, duplicates)


def _level_name(level_num: int) -> str:
    return f"level{level_num}"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each row and add its key. The text hash distinguishes rows that share an id."""
    return wrap_row(
        docs, owner=id_sort_key(), text_hash=F.xxhash64("text"), text=text_or_empty()
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``owner, text_hash, number, line_hash`` for lines long enough to be deduplicated."""
    lines = _with_row_key(docs).select(
        "owner",
        "text_hash",
        F.posexplode(_split_lines(F.col("text"))).alias("number", "line"),
    )
    key = F.btrim("line", F.lit(ASCII_WHITESPACE))
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(key), 256), 1, 32))
    return (
        lines.filter(F.length(key) >= min_length)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    join_keys = ["owner", "text_hash"]
    duplicates_by_row = duplicates.groupBy(join_keys).agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )
    rows = lookup(
        _with_row_key(docs).drop("text"), duplicates_by_row, join_keys, "left"
    ).select(
        "row",
        _split_lines(text_or_empty("row.text")).alias("lines"),
        F.coalesce("numbers", F.array()).alias("numbers"),
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "numbers")
    return unwrap_row(
        rows,
        n_lines=F.size("lines").cast("bigint"),
        dropped_lines=F.col("numbers"),
        kept_text=F.array_join(
            F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
        ),
    )
