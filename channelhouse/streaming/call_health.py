"""Monitor ingested API calls for failures and quota errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.extraction.calls import (
    EMPTY,
    EMPTY_ITEM_SCHEMA,
    is_failed,
    parse_bodies,
)
from channelhouse.functions.walltime import hour_start
from channelhouse.model import CALL_KEY, collect_batch_ids
from channelhouse.operators.joins import prefilter_by_keys
from channelhouse.sources.scratch import checkpoint
from channelhouse.sources.store import Store, Version
from channelhouse.streaming.keyed_table import KeyedTable, quarter_number
from channelhouse.streaming.runner import start_stream

# Error reason returned by the API when the daily quota is exhausted.
QUOTA_EXCEEDED = "quotaExceeded"

CALL_HEALTH = KeyedTable(
    "call_health",
    "endpoint string, hour_start timestamp_ntz, call_count bigint, failed_calls bigint, "
    "empty_calls bigint, quota_errors bigint, failure_rate double",
    keys=("endpoint", "hour_start"),
    section=lambda: quarter_number("hour_start"),
)

_CALL_SCHEMA = "batch_id string, endpoint string, request_key string, page_no int"


def start_call_health(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated call counts per endpoint and hour in ``CALL_HEALTH``."""
    calls = parse_bodies(responses, EMPTY_ITEM_SCHEMA).select(
        *CALL_KEY,
        hour_start(F.col("fetched_at")).alias("hour_start"),
        "status",
        "error_reason",
    )
    return start_stream(calls, store, "call_health", _update_call_health, every)


def _update_call_health(increment: DataFrame, version: Version) -> None:
    incoming = checkpoint(increment.distinct())
    seen_calls = version.read("counted_calls", _CALL_SCHEMA)
    seen_calls = seen_calls.filter(F.col("batch_id").isin(collect_batch_ids(incoming)))
    new_calls = checkpoint(
        incoming.join(
            prefilter_by_keys(seen_calls, incoming.select(CALL_KEY)), CALL_KEY, "anti"
        )
    )
    version.append("counted_calls", new_calls.select(CALL_KEY))

    conditions = {
        "call_count": F.lit(True),
        "failed_calls": is_failed(),
        "empty_calls": F.col("status") == EMPTY,
        "quota_errors": F.col("error_reason").eqNullSafe(QUOTA_EXCEEDED),
    }
    hourly_key = list(CALL_HEALTH.keys)
    deltas = new_calls.select(
        *hourly_key,
        *(cond.cast("bigint").alias(name) for name, cond in conditions.items()),
    )
    totals = CALL_HEALTH.plus(
        version, deltas, among=incoming.select(hourly_key).distinct()
    )
    failure_rate = F.col("failed_calls") / F.col("call_count")
    CALL_HEALTH.upsert(version, totals.withColumn("failure_rate", failure_rate))
