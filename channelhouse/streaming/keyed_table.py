"""A table with one row per key that supports key lookups and upserts from a stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.model import column_names
from channelhouse.operators.groups import first_per_group
from channelhouse.operators.joins import filter_by_keys
from channelhouse.sources.rewrite import compact_writes
from channelhouse.sources.store import Version


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: micro-batches append changed rows and reads keep the latest per key.

    ``section`` derives a low-cardinality partition number from the keys, such as their quarter.
    A lookup scans only the partition directories for its keys and shuffles only the matching rows.
    Appends are compacted whenever there are ``fanout`` of similar size.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    section: Callable[[], Column] = lambda: F.lit(0)
    fanout: int = 16

    def read(self, version: Version, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``among``, a DataFrame of key columns."""
        df = version.read(
            self.name, f"{self.schema}, deleted boolean, change_no int, section int"
        )
        if among is not None and self.name in version.writes:
            partition_ids = [
                row[0] for row in among.select(self.section()).distinct().collect()
            ]
            df = filter_by_keys(df.filter(F.col("section").isin(partition_ids)), among)
        return self._latest(df, drop_deleted=True).select(column_names(self.schema))

    def plus(self, version: Version, deltas: DataFrame, among: DataFrame) -> DataFrame:
        """Return the stored counts for the keys in ``among`` plus ``deltas``, summed by key.

        ``deltas`` may contain several rows per key.
        """
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        ]
        stored = self.read(version, among).select(deltas.columns)
        return stored.unionByName(deltas).groupBy(*self.keys).agg(*sums)

    def upsert(self, version: Version, changes: DataFrame) -> None:
        """Upsert rows by key and remove those marked ``deleted``. Call at most once per commit."""
        metadata_columns = {
            "change_no": F.lit(version.number + 1),
            "section": self.section(),
        }
        metadata_columns |= (
            {} if "deleted" in changes.columns else {"deleted": F.lit(False)}
        )
        version.append(
            self.name,
            changes.withColumns(metadata_columns).hint("rebalance", "section"),
        )
        compact_writes(version, self.name, self.fanout, self._latest)

    def _latest(self, df: DataFrame, drop_deleted: bool) -> DataFrame:
        latest = first_per_group(df, self.keys, [F.desc("change_no")])
        return latest.filter(~F.col("deleted")) if drop_deleted else latest


def quarter_number(timestamp: Column | str) -> Column:
    """Return a time-based partition number: the number of quarters since year 0."""
    day = F.to_date(timestamp)
    return F.year(day) * 4 + F.quarter(day) - 1


def hash_section(key: str, num_partitions: int = 32) -> Column:
    """Return a partition number based on the hash of ``key``."""
    return F.pmod(F.hash(key), F.lit(num_partitions))
