"""Select the top N rows per group.

Spark applies the limit of a filtered ``row_number`` window in each map task before the shuffle, so
even a heavily skewed group shuffles only its top rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in a new ``place`` column."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest lake record per key by ``harvested_at``, then ``record_id``.

    Batch order is ignored.
    """
    return first_per_group(df, keys, [F.desc("harvested_at"), F.desc("record_id")])


def recency_key() -> Column:
    """Return a sort key that is greater for the more recent of two lake records."""
    return F.struct("harvested_at", "record_id")
