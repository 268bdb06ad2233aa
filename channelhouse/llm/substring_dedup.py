"""Remove passages that appear in an earlier document, found by doubling the window length.

A window can be duplicated only if both its halves are. The search therefore starts with short
windows and, at each level, extends only the duplicated ones to twice their length, until it reaches
the target length or no candidates remain.

The corpus is written once as *blocks* of a few megabytes, which are never shuffled again. At each
level a block sends its distinct candidate windows as requests, packed by hash *bucket*, and gets a
one-bit response for each. A passage found in a third of all documents thus costs only one entry per
block. Before the last level an entry is four bytes, since a hash collision only keeps a candidate
for one more level. The last level compares fingerprints of more than 96 bits.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.columns import MAX_ID, ASCII_WHITESPACE, text_or_empty
from channelhouse.llm.fingerprints import (
    merge_spans,
    mix_bits,
    hash_windows,
    hash_words,
)
from channelhouse.llm.workers import chunk_by_size, map_rows
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.bucketed import read_bucketed, write_bucketed
from channelhouse.sources.scratch import new_scratch_path, staged_table

BLOCK_SCHEMA = "doc_ids array<bigint>, texts array<binary>, sizes array<bigint>"
MESSAGE_SCHEMA = "block bigint, bucket bigint, payload binary"
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word bigint, stop_word bigint>>, kept_text string"
)
CLAIM_DTYPE = np.dtype([("short", "<u4"), ("check", "<u8"), ("owner", "<i8")])
IS_WORD_BYTE = np.array([chr(byte) not in ASCII_WHITESPACE for byte in range(256)])


def dedup_substrings(
    docs: DataFrame,
    window: int = 13,
    initial_length: int = 4,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Deduplicate passages, returning only ``doc_id, n_words, n_removed, removed, kept_text``.

    Every input row yields one output row. Words are runs of characters other than ASCII whitespace,
    compared without normalisation. A word is removed if it lies within ``window`` consecutive words
    that also appear in a document with a smaller ``doc_id``. ``removed`` lists these words as
    zero-based, half-open spans. ``kept_text`` is the text without them and their trailing
    whitespace; all other whitespace is preserved.

    Duplicates within a document, or between rows with the same id, are not removed. Null ids sort
    last. A worker needs about 30 times ``block_bytes`` of memory; larger blocks produce fewer,
    larger messages. Neither ``block_bytes`` nor ``initial_length`` affects the result.
    """
    if min(window, initial_length) < 1:
        raise ValueError("window lengths must be at least 1")
    blocks = _pack_blocks(docs, block_bytes)
    buckets = math.ceil(blocks.count() / 2)
    candidates = blocks
    previous_length = 0
    length = min(initial_length, window)
    while True:
        is_last_level = length == window
        emit_requests = partial(
            _emit_window_requests,
            known=previous_length,
            length=length,
            buckets=buckets,
            last=is_last_level,
        )
        requests = map_rows(candidates, emit_requests, MESSAGE_SCHEMA).groupBy("bucket")
        resolve = _resolve_ownership if is_last_level else _resolve_duplicates
        responses = staged_table(requests.applyInArrow(resolve, MESSAGE_SCHEMA))
        if is_last_level or responses.isEmpty():
            break
        candidates = blocks.join(_group_responses_by_block(responses), "block")
        previous_length = length
        length = min(2 * length, window)
    resolved_blocks = blocks.join(_group_responses_by_block(responses), "block", "left")
    return map_rows(
        resolved_blocks, partial(_remove_duplicate_spans, window=window), RESULT_SCHEMA
    )


def _pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack the texts into numbered blocks, bucketed so that joins shuffle only the responses."""

    def pack(rows: Iterator[dict]) -> Iterator[dict]:
        for block in chunk_by_size(
            rows, lambda row: len(row["text"]) + 32, block_bytes
        ):
            doc_ids, texts = (
                [row[name] for row in block] for name in ("doc_id", "text")
            )
            yield {
                "doc_ids": doc_ids,
                "texts": texts,
                "sizes": [len(t.split()) for t in texts],
            }

    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    packed = map_rows(texts, pack, BLOCK_SCHEMA)
    packed = packed.withColumn("block", F.monotonically_increasing_id())
    path = new_scratch_path(spark, "blocks")
    num_partitions = get_shuffle_partitions(spark)
    write_bucketed(packed, path, "block", num_partitions)
    return read_bucketed(
        spark, path, f"{BLOCK_SCHEMA}, block bigint", "block", num_partitions
    )


def _group_responses_by_block(responses: DataFrame) -> DataFrame:
    """Collect each block's payloads in bucket order; they take at most one bit per word."""
    sorted_responses = F.sort_array(F.collect_list(F.struct("bucket", "payload")))
    return (
        responses.groupBy("block")
        .agg(sorted_responses["payload"].alias("answers"))
        .hint("merge")
    )


class _Block:
    """Concatenated word hashes of a block's documents. Documents with no candidate are skipped."""

    def __init__(self, row: dict):
        self.sizes = np.array(row["sizes"])
        self.ends = np.cumsum(self.sizes)
        self.asked, *self.bits = map(
            _unpack_bits, row.get("answers") or [_pack_bits(self.has_room(1))]
        )
        self.words = np.zeros(len(self.asked), np.uint64)
        for text, start, end in zip(row["texts"], self.ends - self.sizes, self.ends):
            if self.asked[start:end].any():
                self.words[start:end] = hash_words(text.split())
        self.ranks = np.array(
            [MAX_ID if id_ is None else id_ for id_ in row["doc_ids"]], np.int64
        )

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a ``length``-word window fits in its document."""
        return np.arange(self.ends[-1]) <= np.repeat(self.ends - length, self.sizes)

    def replay(self, length: int) -> tuple["_Windows", np.ndarray]:
        """Rebuild the windows this block requested and return them with their response bits."""
        return _Windows(self, np.flatnonzero(self.asked), length), np.concatenate(
            self.bits
        )


class _Windows:
    """Candidate windows sorted by hash, with the distinct ``hashes`` and their ``counts``."""

    def __init__(self, block: _Block, starts: np.ndarray, length: int):
        hashes = hash_windows(block.words, length)[starts]
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.block = block
        self.length = length
        self.starts = starts[order]
        self.firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        self.hashes, self.counts = hashes[self.firsts], np.diff(
            self.firsts, append=len(hashes)
        )

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document id of each occurrence and the minimum id per distinct window."""
        doc_ids = np.repeat(self.block.ranks, self.block.sizes)[self.starts]
        return doc_ids, np.minimum.reduceat(doc_ids, self.firsts)

    def claims(self) -> np.ndarray:
        """Return each distinct window's hash, an independent checksum and its minimum doc id."""
        claims = np.empty(len(self.hashes), CLAIM_DTYPE)
        checksums = hash_windows(mix_bits(self.block.words), self.length)
        claims["short"], claims["check"] = (
            self.hashes,
            checksums[self.starts[self.firsts]],
        )
        claims["owner"] = self.ranks()[1]
        return claims


def _emit_window_requests(
    rows: Iterator[dict], known: int, length: int, buckets: int, last: bool
) -> Iterator[dict]:
    """Extend duplicated windows from ``known`` to ``length`` words and emit requests for them."""
    for row in rows:
        block = _Block(row)
        candidates = block.has_room(length)
        if known:
            previous_windows, seen_elsewhere = block.replay(known)
            is_duplicate = np.zeros(len(candidates) + length, bool)
            is_duplicate[previous_windows.starts] = np.repeat(
                seen_elsewhere | (previous_windows.counts > 1), previous_windows.counts
            )
            candidates &= is_duplicate[:-length] & is_duplicate[length - known : -known]
        if not candidates.any():
            continue
        # Pass the candidate mask back to this block in a dedicated bucket that sorts first.
        yield {
            "block": row["block"],
            "bucket": -1 - row["block"],
            "payload": _pack_bits(candidates),
        }
        windows = _Windows(block, np.flatnonzero(candidates), length)
        entries = windows.claims() if last else windows.hashes.astype("<u4")
        bucket_ids = (windows.hashes >> np.uint64(32)) * np.uint64(
            buckets
        ) >> np.uint64(32)
        split_indices = np.flatnonzero(np.diff(bucket_ids)) + 1
        for bucket, bucket_entries in zip(
            bucket_ids[np.append(0, split_indices)].tolist(),
            np.split(entries, split_indices),
        ):
            yield {
                "block": row["block"],
                "bucket": bucket,
                "payload": bucket_entries.tobytes(),
            }


def _resolve_duplicates(messages: pa.Table) -> pa.Table:
    """Flag each window in a bucket whose hash was sent more than once."""

    def is_duplicate(entries: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(entries, return_inverse=True, return_counts=True)
        return (counts > 1)[inverse]

    return _build_responses(messages, np.dtype("<u4"), is_duplicate)


def _resolve_ownership(messages: pa.Table) -> pa.Table:
    """Flag each window in a bucket that another block contains under a smaller document id."""

    def has_earlier_owner(claims: np.ndarray) -> np.ndarray:
        order = np.lexsort((claims["short"], claims["check"]))
        short_hash, checksum, owner = (
            claims[name][order] for name in CLAIM_DTYPE.names
        )
        is_group_start = np.append(
            True, (checksum[1:] != checksum[:-1]) | (short_hash[1:] != short_hash[:-1])
        )
        min_owner = np.minimum.reduceat(owner, np.flatnonzero(is_group_start))
        flags = np.empty(len(claims), bool)
        flags[order] = owner > min_owner[np.cumsum(is_group_start) - 1]
        return flags

    return _build_responses(messages, CLAIM_DTYPE, has_earlier_owner)


def _build_responses(messages: pa.Table, entry_dtype: np.dtype, predicate) -> pa.Table:
    if messages["bucket"][0].as_py() < 0:
        return messages
    payloads = messages["payload"].to_pylist()
    flags = predicate(np.frombuffer(b"".join(payloads), entry_dtype))
    split_indices = np.cumsum(
        [len(payload) // entry_dtype.itemsize for payload in payloads[:-1]], dtype=int
    )
    responses = pa.array(
        map(_pack_bits, np.split(flags, split_indices)), messages["payload"].type
    )
    return messages.drop_columns("payload").append_column("payload", responses)


def _remove_duplicate_spans(rows: Iterator[dict], window: int) -> Iterator[dict]:
    """Remove duplicate spans from each document using the last level's responses."""
    for row in rows:
        block, starts = _Block(row), np.empty(0, int)
        if row["answers"]:
            windows, has_earlier_owner = block.replay(window)
            doc_ids, min_doc_ids = windows.ranks()
            is_duplicate = np.repeat(has_earlier_owner, windows.counts) | (
                doc_ids > np.repeat(min_doc_ids, windows.counts)
            )
            starts = np.sort(windows.starts[is_duplicate])
        starts_by_doc = np.split(starts, np.searchsorted(starts, block.ends[:-1]))
        documents = zip(
            row["doc_ids"],
            row["texts"],
            block.sizes.tolist(),
            block.ends,
            starts_by_doc,
        )
        for doc_id, text, size, end, doc_starts in documents:
            doc_starts = doc_starts - (end - size)
            removed = merge_spans(doc_starts, doc_starts + window)
            yield {
                "doc_id": doc_id,
                "n_words": size,
                "n_removed": sum(stop - start for start, stop in removed),
                "removed": removed,
                "kept_text": _remove_words(text, removed).decode(errors="replace"),
            }


def _remove_words(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    if not removed:
        return text
    word_boundaries = np.flatnonzero(
        np.diff(IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False)
    )
    offsets = np.append(word_boundaries[::2], len(text))
    bounds = [0, *offsets[np.ravel(removed)].tolist(), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def _pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into bytes, prefixed by one byte holding the number of trailing padding bits."""
    return bytes([-len(bits) % 8]) + np.packbits(bits).tobytes()


def _unpack_bits(packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=1))
    return bits[: len(bits) - packed[0]].view(bool)
