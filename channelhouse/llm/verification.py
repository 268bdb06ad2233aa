"""Verify near-duplicate links by exact Jaccard similarity within candidate groups of any size.

A large group usually consists mostly of near-duplicates. Its *core* is the set of shingles found
in the majority of a small sample of members. A member that is missing m of the core's c shingles
and has e extra ones is *close* if ``m + t * e <= (1 - t) * c / 2``. Two close members share at
least ``c - m1 - m2`` of at most ``c + e1 + e2`` shingles, which meets the threshold t, so their
links can be counted without pairwise comparison. All other members are *open* (unresolved) and
are compared against the whole group, one pair of tiles at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.fingerprints import shingle_set
from channelhouse.llm.tiles import repartition_by_cell, merge_labels, assign_tiles
from channelhouse.llm.workers import map_rows, apply_text_udf
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import lookup
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.scratch import staged_table

CORE_SAMPLE_SIZE = 7
SMALLEST_TILE = 64
TILE_SETS = 1024
TILE_SHINGLES = 2**19
COLUMN_BLOCK_SIZE = 4096


def verify_candidate_links(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find the links among ``group, node, copies, shingles, text`` rows and summarise them by node.

    A node can have any number of output rows. Their ``partners`` sum to the total ``copies`` of all
    linked nodes, and their ``anchor`` values provide enough edges to build its connected component.
    """
    close_members = _find_core_members(members, shingle_words, threshold)
    group_totals = close_members.groupBy("group").agg(
        F.sum("copies").alias("all"), F.min("node").alias("anchor")
    )
    partners = (F.col("all") - F.col("copies")).alias("partners")
    close_links = lookup(close_members, group_totals, ["group"]).select(
        "node", partners, "anchor"
    )

    is_open = F.isnull("is_close")
    members = members.join(
        close_members.select("node", F.lit(True).alias("is_close")), "node", "left"
    )
    full_parallelism_tiles = math.sqrt(2 * get_shuffle_partitions(members.sparkSession))

    def count_tiles(condition: Column) -> Column:
        """Return an aggregate for the tile count that bounds cell size and spreads large groups."""
        n_sets = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("shingles")))
        parallel_tiles = F.least(n_sets / SMALLEST_TILE, F.lit(full_parallelism_tiles))
        return F.ceil(
            F.greatest(n_sets / TILE_SETS, n_shingles / TILE_SHINGLES, parallel_tiles)
        )

    tile_counts = members.groupBy("group").agg(
        count_tiles(F.lit(True)).alias("tiles"),
        count_tiles(is_open).alias("open_tiles"),
    )
    to_compare = lookup(members, tile_counts.filter(F.col("open_tiles") > 0), ["group"])
    cells = assign_tiles(
        to_compare, F.col("tiles"), is_open, F.col("open_tiles")
    ).select(
        *("cell", "in_tile", "in_open_tile", "is_close", "node", "copies"),
        F.col("text").cast("binary"),
    )
    compare = partial(_compare_tiles, shingle_words=shingle_words, threshold=threshold)
    open_links = map_rows(
        repartition_by_cell(cells),
        compare,
        "node bigint, partners bigint, anchor bigint",
    )
    return staged_table(open_links.union(close_links))


def _find_core_members(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``group, node, copies`` for the members that are close to their group's core.

    The sample used to compute a core affects only performance, never the final links.
    """

    def compute_cores(groups: Iterator[dict]) -> Iterator[dict]:
        for row in groups:
            sets = [shingle_set(text, shingle_words) for text in row["texts"]]
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield {
                "group": row["group"],
                "core": shingles[2 * counts > len(sets)].tobytes(),
            }

    def is_close(text: bytes, core_bytes: bytes) -> bool:
        shingles = shingle_set(text, shingle_words)
        core = np.frombuffer(core_bytes, np.uint64)
        n_common = len(np.intersect1d(shingles, core, assume_unique=True))
        n_missing = len(core) - n_common
        n_extra = len(shingles) - n_common
        return n_missing + threshold * n_extra <= (1 - threshold) * len(core) / 2

    large_groups = (
        members.groupBy("group").count().filter(F.col("count") > SMALLEST_TILE)
    )
    sample = top_n_per_group(
        lookup(members, large_groups, ["group"]), ["group"], ["node"], CORE_SAMPLE_SIZE
    )
    sample_texts = sample.groupBy("group").agg(
        F.collect_list(F.col("text").cast("binary")).alias("texts")
    )
    candidates = lookup(
        members,
        map_rows(sample_texts, compute_cores, "group bigint, core binary"),
        ["group"],
    )
    is_close_col = apply_text_udf(
        members.sparkSession, is_close, "boolean", F.col("core")
    )
    candidates = candidates.select(
        "group", "node", "copies", is_close_col.alias("is_close")
    )
    return staged_table(candidates.filter("is_close").drop("is_close"))


def _compare_tiles(
    rows: Iterator[dict], shingle_words: int, threshold: float
) -> Iterator[dict]:
    """Compare the two tiles of each cell.

    A pair of open members is compared twice, and each member counts only one of the comparisons.
    """
    for _, cell in groupby(rows, itemgetter("cell")):
        cell = list(cell)
        in_tile, in_open_tile, is_close, nodes, copies = (
            np.array([row[name] or 0 for row in cell])
            for name in ("in_tile", "in_open_tile", "is_close", "node", "copies")
        )
        left = np.flatnonzero(in_tile)
        right = np.flatnonzero(in_open_tile)
        sets = [shingle_set(row["text"], shingle_words) for row in cell]
        sizes = np.array(list(map(len, sets)))
        overlaps = _count_intersections(sets, left, right)
        is_linked = (
            overlaps >= threshold * (sizes[left, None] + sizes[right] - overlaps) - 1e-9
        )
        left_idx, right_idx = np.nonzero(is_linked & (left[:, None] != right))
        src, dst = left[left_idx], right[right_idx]
        partners = np.bincount(dst, copies[src], len(cell))
        partners += np.bincount(src, copies[dst], len(cell)) * is_close
        labels = merge_labels(np.arange(len(cell)), src, dst)
        anchors = nodes.copy()
        np.minimum.at(anchors, labels, nodes)
        for i in np.flatnonzero(partners + (anchors[labels] != nodes)):
            yield {
                "node": nodes[i],
                "partners": int(partners[i]),
                "anchor": anchors[labels[i]],
            }


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each ``left`` set shares with every other ``right`` set, by matrix product."""
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, COLUMN_BLOCK_SIZE):
        block = slice(*np.searchsorted(columns, [start, start + COLUMN_BLOCK_SIZE]))
        incidence = np.zeros(
            (len(sets), min(COLUMN_BLOCK_SIZE, n_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
