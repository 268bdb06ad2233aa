"""Tile pairwise comparisons within groups that may be too large for a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.session import get_shuffle_partitions


def assign_tiles(
    members: DataFrame, num_tiles: Column, is_open: Column, num_open_tiles: Column
) -> DataFrame:
    """Replicate rows into cells so each ``node`` is paired with every open node in its ``group``.

    All members are hashed into ``num_tiles`` tiles, and open members also into ``num_open_tiles``
    tiles. A ``cell`` holds one tile of each kind, flagged by ``in_tile`` and ``in_open_tile``. Each
    (member, open member) pair therefore occurs in exactly one cell, and when few members are open,
    the others are shuffled only once.
    """
    node_tile, node_open_tile = (
        F.pmod(F.xxhash64("node"), count) for count in (num_tiles, num_open_tiles)
    )

    def build_cell(tile: Column, open_tile: Column) -> Column:
        return F.struct(
            F.xxhash64("group", tile, open_tile).alias("cell"),
            (tile == node_tile).alias("in_tile"),
            (is_open & (open_tile == node_open_tile)).alias("in_open_tile"),
        )

    member_cells = F.transform(
        F.sequence(F.lit(0), num_open_tiles - 1),
        lambda open_tile: build_cell(node_tile, open_tile),
    )
    open_cells = F.transform(
        F.sequence(F.lit(0), num_tiles - 1),
        lambda tile: build_cell(tile, node_open_tile),
    )
    open_only_cells = F.filter(open_cells, lambda cell: ~cell.in_tile)
    cells = F.when(is_open, F.concat(member_cells, open_only_cells)).otherwise(
        member_cells
    )
    return members.select("*", F.inline(cells))


def repartition_by_cell(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Spread cells over all partitions regardless of size; sort by cell and ``sort_columns``."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell", *sort_columns
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components joined by ``left``-``right`` edges, labelling each by its smallest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
