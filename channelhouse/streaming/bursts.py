"""Incrementally sessionize each video's comments into discussion bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.walltime import (
    MICROS_PER_SECOND,
    epoch_micros,
    seconds_interval,
)
from channelhouse.model import union_all
from channelhouse.sources.scratch import staged_table
from channelhouse.sources.store import Store, Version
from channelhouse.streaming.keyed_table import KeyedTable, quarter_number
from channelhouse.streaming.runner import start_stream

# A burst is stored in every quarter it overlaps, so a lookup by any time in its range finds it.
_BURSTS = KeyedTable(
    "discussion_bursts",
    "video_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, comment_total bigint, "
    "quarter int",
    keys=("video_id", "burst_start", "quarter"),
    section=lambda: F.col("quarter"),
)


def start_bursts(
    comments: DataFrame, store: Store, every: str | None = None, pause_secs: int = 1800
) -> StreamingQuery:
    """Start a stream that maintains bursts: comment sessions with no gap over ``pause_secs``.

    Spark's session windows require a watermark, which would drop late comments, and sort all of a
    video's comments in one task. Instead, each micro-batch is pre-aggregated to one partial burst
    per video and ``pause_secs``-wide time bucket, since a bucket can't contain a session gap.
    Stored bursts are also at least that far apart. The number of partial bursts to merge per video
    is therefore bounded by the time range rather than the comment count, and only stored bursts in
    neighboring quarters are read.
    """

    def process_micro_batch(batch_df: DataFrame, version: Version) -> None:
        partial_bursts = staged_table(_aggregate_partial_bursts(batch_df, pause_secs))
        lookup_keys = partial_bursts.select(
            "video_id", _explode_quarters(margin_secs=pause_secs)
        )
        stored_bursts = (
            _BURSTS.read(version, among=lookup_keys).drop("quarter").distinct()
        )
        changes = _compute_burst_changes(stored_bursts, partial_bursts, pause_secs)
        _BURSTS.upsert(version, changes.select("*", _explode_quarters(margin_secs=0)))

    events = comments.select(
        "video_id", F.col("comment_published_date").alias("time")
    ).dropna()
    return start_stream(events, store, "discussion_bursts", process_micro_batch, every)


def read_bursts(store: Store) -> DataFrame:
    """Read the bursts as of the last committed micro-batch."""
    bursts = _BURSTS.read(store.current())
    return bursts.filter(F.col("quarter") == quarter_number("burst_start")).drop(
        "quarter"
    )


def _explode_quarters(margin_secs: int) -> Column:
    """Explode a burst into one row per ``quarter`` within ``margin_secs`` of its time range."""
    first_quarter = quarter_number(F.col("burst_start") - seconds_interval(margin_secs))
    last_quarter = quarter_number(F.col("burst_end") + seconds_interval(margin_secs))
    return F.explode(F.sequence(first_quarter, last_quarter)).alias("quarter")


def _aggregate_partial_bursts(comments: DataFrame, pause_secs: int) -> DataFrame:
    micros = epoch_micros(F.col("time"))
    time_bucket = micros - F.pmod(micros, F.lit(pause_secs * MICROS_PER_SECOND))
    return (
        comments.groupBy("video_id", time_bucket.alias("slot"))
        .agg(
            F.min("time").alias("burst_start"),
            F.max("time").alias("burst_end"),
            F.count("*").alias("comment_total"),
        )
        .drop("slot")
    )


def _compute_burst_changes(
    stored_bursts: DataFrame, partial_bursts: DataFrame, pause_secs: int
) -> DataFrame:
    """Return upserts for new or extended bursts, and tombstones for the bursts they supersede."""
    combined = union_all(
        [stored_bursts.withColumn("stored_start", F.col("burst_start")), partial_bursts]
    )
    window = Window.partitionBy("video_id").orderBy("burst_start", "stored_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("burst_start") > prev_max_end + seconds_interval(pause_secs)
    bursts = (
        combined.withColumn("opens", is_new_burst)
        .withColumn("burst_no", F.count_if("opens").over(window))
        .groupBy("video_id", "burst_no")
        .agg(
            F.min("burst_start").alias("start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("comment_total").alias("comment_total"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.some(F.isnull("stored_start")).alias("has_changed"),
        )
    )
    start_times = F.explode(F.array_union(F.array("start"), "stored_starts"))
    return (
        bursts.filter("has_changed")
        .withColumn("burst_start", start_times)
        .select(
            *partial_bursts.columns,
            (F.col("burst_start") != F.col("start")).alias("deleted"),
        )
    )
