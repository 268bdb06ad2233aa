"""Skew-resistant equi-joins that distribute a hot key across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.bloom import BloomFilter
from channelhouse.session import get_shuffle_partitions


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``other`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A plain join does not
    qualify when ``other`` is aggregated by the same keys, or when the result is grouped by them. A
    null-safe join is partitioned by derived keys that no adjacent operator shares, so it always
    qualifies. Whether to broadcast is left to Spark, which decides by size.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame, other: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on a materialized table, salting its hot keys by a hash of ``spread_by``.

    AQE splits a partition only once it is both large and several times the median size. The
    largest joins benefit from handling skew below that threshold: hot keys are detected from a
    sample of the key column, their rows are salted, and only their rows in ``other`` are
    replicated.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return lookup(rows, other, [key], how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(
        F.col(key).isin(hot_keys)
    )
    num_salts = F.when(is_hot, 8 * num_partitions).otherwise(1)
    salted = rows.withColumn("lane", hash_salt(spread_by, num_salts))
    replicated = other.withColumn("lane", explode_salts(num_salts))
    return lookup(salted, replicated, [key, "lane"], how).drop("lane")


def find_hot_keys(
    rows: DataFrame, key: str, share: float = 0.02, sample_fraction: float = 0.01
) -> list:
    """Return the keys, including null, estimated to account for at least ``share`` of the rows.

    At most ``1 / share`` keys are returned. A single-partition table has no hot keys, and keys
    that appear only a few times in the sample are ignored.
    """
    if rows.rdd.getNumPartitions() <= 1:
        return []
    counts = rows.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    threshold = F.greatest(share * counts.select(F.sum("count")).scalar(), F.lit(10))
    return [row[key] for row in counts.filter(F.col("count") >= threshold).collect()]


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a large table whose key is in ``keys_df``, plus a few false positives.

    ``keys_df`` contains only the key columns. Joining a few rows to a large table would shuffle
    the entire table, so a bounded-size Bloom filter of the keys drops rows during the scan instead.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    return BloomFilter.of_keys(keys_df, key_hash).suspects(table, key_hash)


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows of a large table whose key is in ``keys_df`` (null-safe)."""
    return lookup(
        prefilter_by_keys(table, keys_df),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def hash_salt(column_name: str, num_salts: Column) -> Column:
    """Return a deterministic salt in ``[0, num_salts)`` for the skewed side of a join."""
    return F.pmod(F.xxhash64(column_name), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt in ``[0, num_salts)`` for the replicated side of a join."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
