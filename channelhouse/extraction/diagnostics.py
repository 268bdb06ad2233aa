"""Diagnostics for landed API calls: quota usage, calls to retry and field coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from channelhouse.extraction.calls import (
    ERROR,
    MISSING,
    summarize_calls,
    is_failed,
    parse_bodies,
)
from channelhouse.extraction.endpoints import (
    CHANNELS,
    COMMENT_THREADS,
    MAX_VIDEOS,
    PLAYLISTS,
    SEARCH,
    VIDEOS,
    Endpoint,
)
from channelhouse.extraction.search import follow_search_pages
from channelhouse.model import CALL_COLUMNS, CALL_KEY, REQUEST_KEY, union_all
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import checkpoint

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# From the end of the previous match, capture punctuation and keys, then match a string or number.
_NEXT_VALUE_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}\s*:)*+)(?:{_JSON_STRING_PATTERN}|[\d.eE+-]++)'


def count_api_calls(
    requests: DataFrame, responses: DataFrame, max_videos: int = MAX_VIDEOS
) -> DataFrame:
    """Count API calls per request: channel, playlist, one per search page and two per video."""
    video_count = F.size("video_ids")
    return follow_search_pages(requests, responses, max_videos).select(
        *REQUEST_KEY,
        "search_pages",
        video_count.alias("listed_videos"),
        "stop_reason",
        (2 + F.col("search_pages") + 2 * video_count).alias("api_calls"),
    )


def find_calls_to_retry(
    requests: DataFrame, responses: DataFrame, max_videos: int = MAX_VIDEOS
) -> DataFrame:
    """Return the required calls that are missing, are unreadable or returned an error."""

    def build_call_struct(
        endpoint: Endpoint, key: Column, page_no: Column | int = 0
    ) -> Column:
        return F.struct(
            F.lit(endpoint.name).alias("endpoint"),
            key.alias("request_key"),
            F.lit(page_no).alias("page_no"),
        )

    # Pagination stops at the first failure, so only the last search page can have failed.
    channel_id = F.col("channel_id")
    last_page_no = F.col("search_pages") - 1
    calls = F.concat(
        F.array(
            build_call_struct(CHANNELS, channel_id),
            build_call_struct(PLAYLISTS, channel_id),
        ),
        F.array(build_call_struct(SEARCH, channel_id, last_page_no)),
        F.transform("video_ids", lambda video_id: build_call_struct(VIDEOS, video_id)),
        F.transform(
            "video_ids", lambda video_id: build_call_struct(COMMENT_THREADS, video_id)
        ),
    )
    searches = follow_search_pages(requests, responses, max_videos)
    required_calls = searches.select("batch_id", F.inline(calls)).distinct()
    outcomes = lookup(required_calls, summarize_calls(responses), CALL_KEY, "left")
    outcomes = outcomes.fillna({"status": MISSING})
    cause = F.when(F.col("status").isin(MISSING, ERROR), F.col("status")).otherwise(
        "unreadable"
    )
    return outcomes.filter(is_failed()).select(
        *CALL_COLUMNS, cause.alias("cause"), "error_reason"
    )


def compute_field_coverage(responses: DataFrame) -> DataFrame:
    """Count the items containing each leaf field, declared or not, per batch and endpoint.

    Masking an item's strings and numbers leaves only its JSON structure, or shape. There are few
    distinct shapes, so items are counted by shape first and only the shapes are flattened, one
    nesting level per pass.
    """
    masked_items = F.transform(
        "items", lambda item: F.regexp_replace(item, _NEXT_VALUE_PATTERN, '$1""')
    )
    calls = parse_bodies(responses, StringType()).select(
        *CALL_KEY, masked_items.alias("shapes")
    )
    group_keys = ["batch_id", "endpoint"]
    shapes = checkpoint(
        calls.dropDuplicates(CALL_KEY)
        .select(*group_keys, F.explode("shapes").alias("value"))
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("items"))
        .withColumn("shape_id", F.md5("value"))
    )
    leaves = (
        _explode_leaf_paths(shapes)
        .select(*group_keys, "shape_id", "items", "field_path")
        .distinct()
    )
    field_counts = leaves.groupBy(*group_keys, "field_path").agg(
        F.sum("items").alias("items_with")
    )
    return lookup(
        field_counts,
        shapes.groupBy(group_keys).agg(F.sum("items").alias("items_total")),
        group_keys,
    )


def _explode_leaf_paths(documents: DataFrame) -> DataFrame:
    """Explode the JSON objects in ``value`` into one row per leaf, with its ``field_path``."""
    is_object = F.col("value").startswith("{")
    entries = F.explode(F.from_json("value", "map<string,string>")).alias(
        "name", "member"
    )
    child_columns = {
        "field_path": F.concat_ws(".", "field_path", "name"),
        "value": F.col("member"),
    }
    objects = documents.filter(is_object).withColumn(
        "field_path", F.lit(None).cast("string")
    )
    leaves = []
    while not leaves or not objects.isEmpty():
        children = checkpoint(
            objects.select("*", entries)
            .withColumns(child_columns)
            .drop("name", "member")
        )
        leaves.append(children.filter(~is_object))
        objects = children.filter(is_object)
    return union_all(leaves)
