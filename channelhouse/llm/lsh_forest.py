"""A MinHash LSH forest (Bawa et al., 2005) that groups potentially similar sets.

A signature has one byte per MinHash value, and each *tree* uses its own slice of it as a path.
Sorting a tree's paths gives an implicit trie: leaves that share a prefix are adjacent. The search
starts from full paths and shortens the matched prefix one byte at a time until the forest reaches
the target recall. A prefix whose leaves are all connected already needs no further comparisons.

Each task emits only enough edges to connect its groups, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.fingerprints import mix_bits
from channelhouse.llm.tiles import repartition_by_cell, merge_labels, assign_tiles
from channelhouse.llm.workers import map_batches, align_batches_to_groups
from channelhouse.operators.graph import connected_components
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import staged_table

TILE_LEAVES = 2048
SHINGLE_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs with Jaccard similarity ``threshold`` with probability at least ``recall``.

    The false negative budget is split evenly between the tries and the full-signature comparison
    that filters out their false positives. Pairs above the threshold are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    @cached_property
    def shortest_prefix(self) -> int:
        """The prefix length the search must go down to in order to reach the target recall."""
        for length in range(self.depth, 0, -1):
            if (1 - self.threshold**length) ** self.trees <= (1 - self.recall) / 2:
                return length
        raise ValueError(f"{self.trees} trees can't reach a recall of {self.recall}")

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature bytes for two sets to be a candidate pair."""
        n, p = self.trees * self.depth, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            miss_rate <= (1 - self.recall) / 2 for miss_rate in accumulate(binomial_pmf)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        return mix_bits(seeds).astype(np.uint32) | np.uint32(1)

    def signature(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of 64-bit hashes."""
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                min_hashes,
                np.multiply.outer(batch, self._multipliers).min(axis=0),
                out=min_hashes,
            )
        return min_hashes.astype(np.uint8).tobytes()

    def candidate_groups(self, signatures: DataFrame) -> DataFrame:
        """Return ``node, component`` for the ``node, signature`` rows that have a candidate match.

        Each bucket (the subtrie under a shortest prefix) is searched independently. Most hold a
        single leaf, whose signature is not shuffled. Large buckets are first split into tiles that
        are searched separately. This connects clusters of near duplicates, since each tree splits
        them differently; only leaves outside the bucket's largest component are then compared with
        every tile.
        """
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        bucket = F.xxhash64("tree", self._path(self.shortest_prefix)).alias("group")
        leaves = signatures.withColumn("tree", tree).select("node", "tree", bucket)
        collision_buckets = (
            leaves.groupBy("group")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        leaves = staged_table(lookup(leaves, collision_buckets, ["group"]))

        num_tiles = F.ceil(F.col("members") / TILE_LEAVES)
        salted_key = F.xxhash64("group", F.pmod(F.xxhash64("node", "group"), num_tiles))
        components = connected_components(
            self._edges(leaves.withColumn("cell", salted_key), signatures)
        )

        tiled_leaves = leaves.filter(F.col("members") > TILE_LEAVES).join(
            components, "node", "left"
        )
        tiled_leaves = tiled_leaves.withColumn(
            "component", F.coalesce("component", "node")
        )
        sizes = tiled_leaves.groupBy("group", "component").count()
        largest = sizes.groupBy("group").agg(
            F.max(F.struct("count", "component")).alias("largest")
        )
        num_outside = F.col("members") - F.col("largest.count")
        unresolved = lookup(tiled_leaves, largest, ["group"]).filter(num_outside > 0)
        if unresolved.isEmpty():
            return components
        is_outside = F.col("component") != F.col("largest.component")
        cells = assign_tiles(
            unresolved, num_tiles, is_outside, F.ceil(num_outside / TILE_LEAVES)
        )
        return connected_components(self._edges(cells, signatures).union(components))

    def _path(self, length: int) -> Column:
        return F.substring("signature", F.col("tree") * self.depth + 1, length)

    def _edges(self, cells: DataFrame, signatures: DataFrame) -> DataFrame:
        leaves = cells.join(signatures, "node").withColumn(
            "path", self._path(self.depth)
        )
        sorted_leaves = repartition_by_cell(
            leaves.select("cell", "node", "path", "signature"), "path"
        )
        return map_batches(sorted_leaves, self._search, "a bigint, b bigint")

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "cell"):
            cells = batch["cell"].to_numpy()
            nodes = batch["node"].to_numpy()
            paths = _to_byte_matrix(batch["path"])
            lcp = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
            lcp[cells[1:] != cells[:-1]] = 0
            labels = self._ascend(_to_byte_matrix(batch["signature"]), lcp)
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, labels, nodes)
            has_edge = min_nodes[labels] != nodes
            yield pa.record_batch(
                {"a": nodes[has_edge], "b": min_nodes[labels][has_edge]}
            )

    def _ascend(self, signatures: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Label sorted leaves by component, bottom-up.

        ``lcp`` holds the length of each leaf's longest common prefix with the next leaf.
        """

        def merge_similar(
            labels: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            is_disconnected = labels[left] != labels[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_similar = (signatures[left] == signatures[right]).sum(
                axis=1
            ) >= self.least_agreement
            return merge_labels(labels, left[is_similar], right[is_similar])

        labels = branch_ids = np.arange(len(signatures))
        for length in range(self.depth, self.shortest_prefix - 1, -1):
            neighbours = np.flatnonzero(lcp == length)
            labels = merge_similar(labels, neighbours, neighbours + 1)
            prefix_ids = np.append(0, np.cumsum(lcp < length))
            for left, right in _iter_candidate_pairs(prefix_ids, labels):
                is_cross_branch = branch_ids[left] != branch_ids[right]
                labels = merge_similar(
                    labels, left[is_cross_branch], right[is_cross_branch]
                )
            branch_ids = prefix_ids
        return labels


def _iter_candidate_pairs(
    prefix_ids: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each leaf outside its prefix's largest component with all leaves under that prefix."""
    sizes = np.bincount(prefix_ids)
    starts = np.cumsum(sizes) - sizes
    largest = np.maximum.reduceat(
        np.bincount(labels)[labels] * len(labels) + labels, starts
    )
    outside_leaves = np.flatnonzero(labels != (largest % len(labels))[prefix_ids])
    batch_ids = np.cumsum(sizes[prefix_ids[outside_leaves]]) // PAIR_BATCH_SIZE
    for batch in np.split(outside_leaves, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = sizes[prefix_ids[batch]]
        offsets = starts[prefix_ids[batch]] - (np.cumsum(counts) - counts)
        yield np.repeat(batch, counts), np.repeat(offsets, counts) + np.arange(
            counts.sum()
        )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
