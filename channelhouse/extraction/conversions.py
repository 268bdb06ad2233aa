"""Compare raw and parsed counters, timestamps and durations to debug rejected items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.extraction.calls import parse_endpoint_calls, get_first_pages
from channelhouse.extraction.endpoints import (
    CHANNELS,
    COMMENT_THREADS,
    VIDEOS,
    Endpoint,
)
from channelhouse.functions.normalize import parse_counter, parse_duration, parse_time
from channelhouse.model import CALL_COLUMNS, CALL_KEY, union_all


def normalize_counters(responses: DataFrame) -> DataFrame:
    """Return one row per counter of each channel and video. Missing counters are never rejected."""
    counters = union_all(
        _extract_counters(responses, endpoint.parsed_by(parse_counter))
        for endpoint in (CHANNELS, VIDEOS)
    )
    return counters.withColumn(
        "rejected", F.isnotnull("raw_text") & F.isnull("counter_value")
    )


def _extract_counters(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    counters = [
        F.struct(
            F.lit(field.path.split(".")[-1]).alias("counter_name"),
            field.raw().alias("raw_text"),
            field.value().alias("counter_value"),
        )
        for field in endpoint.fields
    ]
    return _get_first_items(responses, endpoint).select(
        "batch_id",
        F.lit(endpoint.name).alias("endpoint"),
        F.col(endpoint.key).alias("request_key"),
        F.inline(F.array(*counters)),
    )


def normalize_timestamps(responses: DataFrame) -> DataFrame:
    """Return the publication timestamp of each video and comment thread, across all pages."""
    timestamps = union_all(
        _extract_timestamps(responses, endpoint.parsed_by(parse_time))
        for endpoint in (VIDEOS, COMMENT_THREADS)
    )
    return timestamps.withColumns(
        {
            "published_text": F.col("published").cast("string"),
            "rejected": F.isnull("published"),
        }
    )


def _extract_timestamps(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    (time_field,) = endpoint.fields
    calls = parse_endpoint_calls(responses, endpoint).withColumnRenamed(
        endpoint.key, "request_key"
    )
    items = calls.dropDuplicates(CALL_KEY).select(
        *CALL_KEY, F.posexplode("items").alias("pos", "item")
    )
    return items.select(
        *CALL_COLUMNS,
        "pos",
        time_field.raw().alias("raw_text"),
        time_field.value().alias("published")
    )


def normalize_durations(responses: DataFrame) -> DataFrame:
    """Return one row per video, with its duration in whole seconds."""
    endpoint = VIDEOS.parsed_by(parse_duration)
    (duration_field,) = endpoint.fields
    durations = _get_first_items(responses, endpoint).select(
        "batch_id",
        "video_id",
        duration_field.raw().alias("raw_text"),
        duration_field.value().alias("duration_secs"),
    )
    return durations.withColumn("rejected", F.isnull("duration_secs"))


def _get_first_items(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    return get_first_pages(responses, endpoint).withColumn("item", F.explode("items"))
