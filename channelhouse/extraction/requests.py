"""Join each request to all its API calls: channel, playlist, search, videos and comments."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.extraction.calls import EMPTY, OK, get_first_pages
from channelhouse.extraction.endpoints import (
    CHANNELS,
    COMMENT_THREADS,
    MAX_COMMENTS,
    MAX_VIDEOS,
    PLAYLISTS,
    SEARCH,
    VIDEOS,
)
from channelhouse.extraction.records import extract_channels_with_playlists, flatten
from channelhouse.extraction.search import follow_search_pages, explode_video_listings
from channelhouse.model import (
    CHANNEL,
    COMMENT,
    PLAYLIST,
    REQUEST_KEY,
    VIDEO,
    VIDEO_BATCH_KEY,
    union_all,
)
from channelhouse.operators.joins import find_hot_keys, lookup, prefilter_by_keys
from channelhouse.sources.scratch import checkpoint, staged_table


class ExtractionResult(NamedTuple):
    """Valid and rejected records for a set of requests. Each channel row includes its playlist.

    A video or comment with a rejected ancestor inherits that reject reason as its ``cause``.
    """

    channels: DataFrame
    videos: DataFrame
    comments: DataFrame


def extract_requests(
    requests: DataFrame,
    responses: DataFrame,
    max_videos: int = MAX_VIDEOS,
    max_comments: int = MAX_COMMENTS,
    *,
    few: bool = False,
    below_rejects: bool = False,
    by_endpoint: bool = False,
) -> ExtractionResult:
    """Extract the records of distinct requests, parsing each response body once.

    Record IDs are the request's ``record_id`` plus an offset based on list position. Set ``few``
    when the requests are a small subset of their batch, to avoid parsing unrelated responses.
    Videos of rejected requests are excluded unless ``below_rejects`` is set.

    Channel-level calls are a small fraction of the responses and are read by three steps. They are
    staged in a single scan, unless ``by_endpoint`` indicates that the responses are already
    partitioned by endpoint.
    """

    def prefilter_responses(df: DataFrame, key: str) -> DataFrame:
        request_keys = df.select("batch_id", F.col(key).alias("request_key"))
        return prefilter_by_keys(responses, request_keys) if few else responses

    calls = prefilter_responses(requests, "channel_id")
    if not by_endpoint:
        is_channel_call = F.col("endpoint").isin(
            CHANNELS.name, PLAYLISTS.name, SEARCH.name
        )
        calls = staged_table(calls.filter(is_channel_call), by="endpoint")
    channels = checkpoint(
        extract_channels_with_playlists(requests, calls)
        .join(follow_search_pages(requests, calls, max_videos), REQUEST_KEY)
        .join(requests, REQUEST_KEY)
        .withColumn("reject_reason", F.coalesce("reject_reason", "search_problem"))
    )
    searches = channels if below_rejects else channels.filter(F.isnull("reject_reason"))
    listings = explode_video_listings(searches, "record_id", "reject_reason").select(
        *REQUEST_KEY,
        "video_id",
        (F.col("record_id") + F.col("pos").cast("bigint") * max_comments).alias(
            "record_id"
        ),
        F.col("reject_reason").alias("cause"),
    )

    joined = join_video_pages(
        listings, prefilter_responses(listings, "video_id"), max_comments
    )
    videos = checkpoint(
        flatten(joined.select(*listings.columns, "video.*", "threads"), VIDEOS)
    )

    # A video that the API no longer returns has no record, but its comment threads are still kept.
    videos_with_cause = videos.withColumn("cause", F.coalesce("cause", "reject_reason"))
    inherited_reason = F.when(F.isnotnull("cause"), "its video was rejected")
    comments = flatten(
        videos_with_cause.select(*listings.columns, "threads.*"), COMMENT_THREADS
    ).withColumns(
        {
            "record_id": F.col("record_id") + F.col("pos"),
            "reject_reason": F.coalesce("reject_reason", inherited_reason),
        }
    )
    has_record = F.col("status") != EMPTY
    return ExtractionResult(
        channels, videos.filter(has_record).drop("pos"), comments.filter(has_record)
    )


def join_video_pages(
    listings: DataFrame, responses: DataFrame, max_comments: int
) -> DataFrame:
    """Left join each listing to the parsed ``video`` and ``threads`` pages of its video.

    The pages are shuffled once for deduplication, and the narrow listings are shuffled to match
    that partitioning. Only hot keys, the few videos listed by very many requests, use a join whose
    skewed partitions can be split.
    """
    page_specs = [("video", VIDEOS, 1), ("threads", COMMENT_THREADS, max_comments)]

    def join_pages(
        df: DataFrame, calls: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        for name, endpoint, max_items in page_specs:
            page = F.struct("harvested_at", "status", "items").alias(name)
            pages = get_first_pages(calls, endpoint, max_items).select(
                *VIDEO_BATCH_KEY, page
            )
            df = join_fn(df, pages, VIDEO_BATCH_KEY, "left")
        return df

    hot_keys = find_hot_keys(listings, "video_id", share=0.001)
    non_skewed = join_pages(
        listings.filter(~F.col("video_id").isin(hot_keys)), responses, DataFrame.join
    )
    if not hot_keys:
        return non_skewed
    hot_calls = responses.filter(F.col("request_key").isin(hot_keys))
    return non_skewed.unionByName(
        join_pages(listings.filter(F.col("video_id").isin(hot_keys)), hot_calls, lookup)
    )


def count_rejects_by_reason(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count rejected ``records`` and affected channels per batch, entity and reject reason.

    A record with rejected ancestors is counted under the topmost ancestor's reason. A failed page
    of comments has an unknown size, so it counts as one record, and only if no ancestor is
    rejected.
    """
    distinct_requests = (
        requests.select(REQUEST_KEY).distinct().withColumn("record_id", F.lit(0))
    )
    channels, videos, comments = extract_requests(
        distinct_requests, responses, below_rejects=True
    )
    comments = comments.filter((F.col("status") == OK) | F.isnull("cause"))
    entity_dfs = {
        CHANNEL: channels,
        PLAYLIST: channels,
        VIDEO: videos,
        COMMENT: comments,
    }
    records = union_all(
        df.withColumn("entity", F.lit(entity.name)) for entity, df in entity_dfs.items()
    )
    with_root_cause = records.withColumn(
        "reject_reason", F.coalesce("cause", "reject_reason")
    )
    return (
        with_root_cause.filter(F.isnotnull("reject_reason"))
        .groupBy("batch_id", "entity", "reject_reason")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("channel_id").alias("channel_count"),
        )
    )
