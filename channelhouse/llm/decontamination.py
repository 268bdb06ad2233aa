"""Find benchmark text in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and a word is a run of
ASCII letters, digits and non-ASCII characters. The automaton scans each normalised document once,
and its matches are mapped back to offsets in the original text.

An automaton of overlapping windows would store each word once per window. Instead, each item is
stored once, split into *segments* of half a window. Every window contains a full segment, so only
the windows around each match need to be compared with the benchmark's windows.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.columns import text_or_empty, unwrap_row, wrap_row
from channelhouse.llm.fingerprints import merge_spans
from channelhouse.llm.words import tokenize_words
from channelhouse.llm.workers import chunk_by_size, apply_text_udf
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import staged_table

RAW_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SCAN_RESULT_SCHEMA = (
    "struct<n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<start bigint, stop bigint, first_word bigint, stop_word bigint>>>"
)

Item = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    max_item_bytes: int = 2**22,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``items`` has ``item_id, text``; a question and its answer may be two rows with the same id. A
    window is any ``window`` consecutive words of an item, or the whole item if it is shorter. Items
    without words match nothing. Items with a null id match, but are omitted from ``item_ids``.

    A word inside any occurrence of a window is a *hit*. ``spans`` lists the runs of hits as
    zero-based, half-open ranges, both in code points of the original text and in words.
    ``item_ids`` are sorted as strings. A row is contaminated if it has a hit and at least
    ``min_percent`` of its words are hits. Only the text is used, so ids may be null or duplicated.

    Up to ``max_item_bytes`` of items are broadcast without a shuffle, and use about 80 times that
    much memory in each Python worker. A larger benchmark is scanned in batches, with the same
    result.
    """
    spark = docs.sparkSession
    rows = wrap_row(docs, text=F.col("text"), digest=F.sha2(text_or_empty(), 256))
    batches = _iter_item_batches(items, max_item_bytes)
    first_batch = next(batches, [])
    extra_matches = None
    for batch in batches:
        matches = rows.select(
            "digest", _build_scan_column(spark, batch, window).alias("found")
        )
        matches = staged_table(matches.filter(F.col("found.n_hit") > 0).distinct())
        extra_matches = (
            matches if extra_matches is None else extra_matches.union(matches)
        )
    extra_columns = []
    if extra_matches is not None:
        extra_matches = extra_matches.groupBy("digest").agg(
            F.collect_list("found").alias("further")
        )
        rows = lookup(rows.drop("text"), extra_matches, ["digest"], "left")
        rows = rows.withColumn("text", F.col("row.text"))
        extra_columns = [F.col("further")]

    rows = rows.withColumn(
        "found", _build_scan_column(spark, first_batch, window, *extra_columns)
    )
    results = {
        name: F.col("found")[name] for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    meets_threshold = 100 * results["n_hit"] >= min_percent * results["n_words"]
    return unwrap_row(
        rows, **results, contaminated=(results["n_hit"] > 0) & meets_threshold
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    annotated = find_contamination(wrap_row(docs, text=F.col("text")), items, **options)
    return unwrap_row(annotated.filter(~F.col("contaminated")))


def _iter_item_batches(items: DataFrame, max_bytes: int) -> Iterator[list[Item]]:
    """Stream the items to the driver in size-bounded batches, one batch at a time."""
    rows = items.select(F.col("item_id").cast("string"), text_or_empty().cast("binary"))
    local_items = ((item_id, bytes(text)) for item_id, text in rows.toLocalIterator())
    return chunk_by_size(local_items, lambda item: len(item[1]) + 1, max_bytes)


def _build_scan_column(
    spark: SparkSession, items: list[Item], window: int, *extra_columns: Column
) -> Column:
    broadcast_scanner = spark.sparkContext.broadcast(
        ContaminationScanner(items, window)
    )
    return apply_text_udf(
        spark,
        lambda *row: broadcast_scanner.value.scan(*row),
        SCAN_RESULT_SCHEMA,
        *extra_columns,
    )


@dataclass(frozen=True)
class ContaminationScanner:
    """Matches benchmark windows. Broadcast as raw items; each worker builds the automaton once."""

    items: list[Item]
    window: int

    def scan(self, text: bytes, extra_results: list[dict] | None = None) -> dict:
        """Scan a text for these items and merge in ``extra_results`` from other item batches."""
        words = tokenize_words(text)
        hits, item_ids, matched_ngrams = [], set(), set()
        for start, stop in self._candidates(words):
            if (ngram := b" ".join(words[start:stop])) in self._holders:
                hits.append((start, stop))
                matched_ngrams.add(ngram)
        for ngram in matched_ngrams:
            item_ids.update(self._holders[ngram])
        for result in extra_results or []:
            hits += [
                (span["first_word"], span["stop_word"]) for span in result["spans"]
            ]
            item_ids.update(result["item_ids"])
        if not hits:
            return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}

        word_spans = merge_spans(*np.array(sorted(hits)).T)
        offsets = [
            word.span()
            for word in RAW_WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        return {
            "n_words": len(words),
            "n_hit": sum(stop - start for start, stop in word_spans),
            "item_ids": sorted(item_ids - {None}),
            "spans": [
                (offsets[start][0], offsets[stop - 1][1], start, stop)
                for start, stop in word_spans
            ],
        }

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Map each segment to its word count. An item shorter than a window is one segment."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, words in self._item_words():
            length = len(words) if len(words) < self.window else self._piece_words
            for start in range(0, len(words) - length + 1, length):
                automaton.add_word(
                    _join_padded_words(words[start : start + length]), length
                )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _holders(self) -> dict[bytes, list[str | None]]:
        """Inverted index from each space-joined window to the ids of the items containing it."""
        item_ids_by_ngram = defaultdict(list)
        for item_id, words in self._item_words():
            starts = range(max(len(words) - self.window, 0) + 1)
            for ngram in {
                b" ".join(words[start : start + self.window]) for start in starts
            }:
                item_ids_by_ngram[ngram].append(item_id)
        return item_ids_by_ngram

    @property
    def _piece_words(self) -> int:
        return (self.window + 1) // 2

    def _item_words(self) -> Iterator[tuple[str | None, list[bytes]]]:
        return (
            (item_id, words)
            for item_id, text in self.items
            if (words := tokenize_words(text))
        )

    def _candidates(self, words: list[bytes]) -> set[tuple[int, int]]:
        """Return the word ranges of automaton matches and of windows with a matched segment."""
        matches = (
            list(self.automaton.iter(_join_padded_words(words)))
            if len(self.automaton)
            else []
        )
        if not matches:
            return set()
        # A match ends on the space after its last word.
        space_offsets = np.cumsum([len(word) + 1 for word in words])
        stops = np.searchsorted(space_offsets, [end for end, _ in matches]) + 1
        ranges = set()
        for stop, (_, length) in zip(stops.tolist(), matches):
            ranges.add((stop - length, stop))
            if length == self._piece_words:
                last_start = min(stop - length, len(words) - self.window)
                starts = range(max(stop - self.window, 0), last_start + 1)
                ranges.update((start, start + self.window) for start in starts)
        return ranges


def _join_padded_words(words: list[bytes]) -> str:
    """Decode one character per byte and pad each word with spaces so only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "
