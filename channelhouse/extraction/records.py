"""Flatten response items into typed records.

Invalid records are kept and flagged with a ``reject_reason``, so the caller can decide whether to
fail or quarantine them. Channel and video IDs come from the request, because a failed or empty
response contains no ID.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.extraction.calls import EMPTY, MISSING, OK, is_failed, get_first_pages
from channelhouse.extraction.endpoints import (
    CHANNELS,
    COMMENT_THREADS,
    MAX_COMMENTS,
    PLAYLISTS,
    VIDEOS,
    Endpoint,
    Field,
)
from channelhouse.model import CHANNEL, REQUEST_KEY, VIDEO

THREAD_COLUMNS = [field.column for field in COMMENT_THREADS.fields]


def flatten(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode each page's ``items`` into rows with ``pos``, typed fields and ``reject_reason``.

    A page without items produces one row, with defaults if it is empty or nulls if it failed.
    A null ``status``, as produced by an outer join, is treated as a missing call.
    """
    items = pages.fillna({"status": MISSING}).select(
        "*", F.posexplode_outer("items").alias("pos", "item")
    )
    value_columns, reject_reason = _build_endpoint_expressions(endpoint)
    return (
        items.withColumns(value_columns)
        .withColumns(
            {"pos": F.coalesce("pos", F.lit(0)), "reject_reason": reject_reason}
        )
        .drop("items", "item")
    )


@cache
def _build_endpoint_expressions(endpoint: Endpoint) -> tuple[dict[str, Column], Column]:
    """Build an endpoint's typed columns and reject reason. Cached for reuse by streaming jobs."""
    value_columns = {
        field.column: _build_value_column(field) for field in endpoint.fields
    }
    first_error = F.coalesce(
        *(
            error
            for field in endpoint.fields
            for error in _build_validation_errors(field)
        )
    )
    error_message = F.when(is_failed(), F.concat(F.lit("call: "), "status")).when(
        F.col("status") == OK, F.concat(F.lit("item: "), first_error)
    )
    return value_columns, F.concat(F.lit(f"{endpoint.name} "), error_message)


def _build_value_column(field: Field) -> Column:
    if field.if_empty is not None:
        return F.when(F.col("status") == EMPTY, field.if_empty).otherwise(field.value())
    if field.if_absent is not None:
        return F.when(F.col("status") == OK, field.value())
    return field.value()


def _build_validation_errors(field: Field) -> list[Column]:
    """Return one error message column per validation check, null where the check passes."""
    errors = []
    if field.required:
        errors.append(F.when(field.raw().isNull(), f"{field.path} is absent"))
    if field.parse:
        is_malformed = field.raw().isNotNull() & F.isnull(field.column)
        errors.append(F.when(is_malformed, f"{field.path} is malformed"))
    return errors


def _extract_record_per_request(
    requests: DataFrame, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    request_keys = requests.select(REQUEST_KEY).distinct()
    pages = request_keys.join(get_first_pages(responses, endpoint), REQUEST_KEY, "left")
    return flatten(pages, endpoint).drop("status", "pos")


def extract_channels_with_playlists(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the channel and first playlist of each distinct request, with their fetch times."""
    channels = _extract_record_per_request(requests, responses, CHANNELS)
    playlists = _extract_record_per_request(
        requests, responses, PLAYLISTS
    ).withColumnsRenamed(
        {"harvested_at": "playlist_harvested_at", "reject_reason": "playlist_reason"}
    )
    return (
        channels.join(playlists, REQUEST_KEY)
        .withColumn("reject_reason", F.coalesce("reject_reason", "playlist_reason"))
        .drop("playlist_reason")
    )


def extract_channels(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one record per requested channel. Unknown channels get empty strings and zeros."""
    records = extract_channels_with_playlists(requests, responses)
    return _with_reject_status(
        records, *REQUEST_KEY, *CHANNEL.value_columns, "playlist_id"
    )


def extract_playlists(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each requested channel's first playlist, or the sentinel if it has none."""
    records = _extract_record_per_request(requests, responses, PLAYLISTS)
    return _with_reject_status(records, *REQUEST_KEY, "playlist_id", "playlist_name")


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Flatten the first item of each non-empty videos call."""
    return flatten(
        get_first_pages(responses, VIDEOS).filter(F.col("status") != EMPTY), VIDEOS
    )


def extract_videos(responses: DataFrame) -> DataFrame:
    """Return one record per landed videos call, omitting videos that the API no longer returns."""
    records = flatten_videos(responses)
    return _with_reject_status(
        records, "batch_id", "video_id", *VIDEO.value_columns, "tags"
    )


def flatten_comments(
    responses: DataFrame, max_comments: int = MAX_COMMENTS
) -> DataFrame:
    """Flatten the first ``max_comments`` threads of each non-empty first page of comments."""
    pages = get_first_pages(responses, COMMENT_THREADS, max_comments)
    return flatten(pages.filter(F.col("status") != EMPTY), COMMENT_THREADS)


def extract_comments(
    responses: DataFrame, max_comments: int = MAX_COMMENTS
) -> DataFrame:
    """Return each video's first ``max_comments`` threads. Invalid ones count towards the limit."""
    records = flatten_comments(responses, max_comments)
    return _with_reject_status(records, "batch_id", "video_id", "pos", *THREAD_COLUMNS)


def _with_reject_status(records: DataFrame, *columns: str) -> DataFrame:
    return records.select(
        *columns, F.isnotnull("reject_reason").alias("rejected"), "reject_reason"
    )
