"""Build each requested channel's video list from its paginated search results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.extraction.calls import MISSING, parse_endpoint_calls, is_failed
from channelhouse.extraction.endpoints import MAX_VIDEOS, SEARCH
from channelhouse.model import REQUEST_KEY, union_all
from channelhouse.operators.groups import top_n_per_group


def follow_search_pages(
    requests: DataFrame, responses: DataFrame, max_videos: int = MAX_VIDEOS
) -> DataFrame:
    """Return one row per distinct request, with the videos found and where pagination stopped.

    Pagination starts at page 0. The ``stop_reason`` is ``failed`` if a page failed, ``cap`` if
    ``max_videos`` was reached, or ``last_page`` if there is no next page token. ``search_pages``
    counts the pages followed. ``video_ids`` are in result order, including duplicates. After a
    failure the list would be incomplete, so it is empty and ``search_problem`` gives the reason.
    """
    if max_videos < 1:
        raise ValueError("max_videos must be at least 1")
    video_count = F.size("video_ids")

    # A later page is relevant only if it adds a video or ends pagination. The search must stop
    # within max_videos such pages, so the window below is small however many pages have landed.
    is_relevant = (F.col("page_no") == 0) | (video_count > 0) | ~F.col("has_next")
    pages = _get_landed_and_expected_pages(requests, responses, max_videos).filter(
        is_relevant
    )
    pages = top_n_per_group(pages, REQUEST_KEY, ["page_no"], max_videos + 1)

    page_window = Window.partitionBy(REQUEST_KEY).orderBy("page_no")
    preceding = page_window.rowsBetween(Window.unboundedPreceding, -1)
    should_follow = F.every("has_next").over(preceding) & (
        F.sum(video_count).over(preceding) < max_videos
    )
    followed_pages = pages.withColumn(
        "followed", F.coalesce(should_follow, F.lit(True))
    ).filter("followed")

    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "video_ids")))
    searches = followed_pages.groupBy(REQUEST_KEY).agg(
        F.some("requested").alias("requested"),
        F.max("page_no").alias("last_page_no"),
        F.max_by("status", "page_no").alias("status"),
        F.slice(F.flatten(sorted_pages["video_ids"]), 1, max_videos).alias("video_ids"),
    )
    stop_reason = (
        F.when(is_failed(), "failed")
        .when(video_count == max_videos, "cap")
        .otherwise("last_page")
    )
    error_message = F.format_string(
        "search call for page %d: %s", "last_page_no", "status"
    )
    return searches.filter("requested").select(
        *REQUEST_KEY,
        (F.col("last_page_no") + 1).cast("int").alias("search_pages"),
        stop_reason.alias("stop_reason"),
        F.when(is_failed(), _empty_video_ids())
        .otherwise(F.col("video_ids"))
        .alias("video_ids"),
        F.when(is_failed(), error_message).alias("search_problem"),
    )


def _get_landed_and_expected_pages(
    requests: DataFrame, responses: DataFrame, max_videos: int
) -> DataFrame:
    """Return one row per search page, marking expected pages that have not landed as ``missing``.

    Page 0 is expected for every request, and page n + 1 whenever page n has a next page token.
    """
    page_no = F.col("page_no").cast("bigint")
    has_next = F.col("next_page_token") != ""
    landed_page = F.struct(
        "status",
        has_next.alias("has_next"),
        F.slice(F.array_compact("items.id.videoId"), 1, max_videos).alias("video_ids"),
    )
    page_offsets = F.explode(F.when(has_next, F.lit([0, 1])).otherwise(F.lit([0])))
    calls = parse_endpoint_calls(responses.filter(page_no >= 0), SEARCH).select(
        *REQUEST_KEY, page_no, landed_page.alias("landed"), page_offsets.alias("step")
    )
    pages_from_calls = calls.select(
        *REQUEST_KEY,
        (page_no + F.col("step")).alias("page_no"),
        F.when(F.col("step") == 0, F.col("landed")).alias("landed"),
    )
    pages_from_requests = requests.select(
        *REQUEST_KEY, F.lit(0).alias("page_no"), F.lit(True).alias("requested")
    )
    pages = (
        union_all([pages_from_calls, pages_from_requests])
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(
            F.some("requested").alias("requested"),
            F.any_value("landed", True).alias("landed"),
        )
    )
    return pages.select(
        *REQUEST_KEY,
        "page_no",
        "requested",
        F.coalesce("landed.status", F.lit(MISSING)).alias("status"),
        F.coalesce("landed.has_next", F.lit(False)).alias("has_next"),
        F.coalesce("landed.video_ids", _empty_video_ids()).alias("video_ids"),
    )


def _empty_video_ids() -> Column:
    return F.array().cast("array<string>")


def explode_video_listings(searches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per listing, with its ``pos`` in the channel's list and ``extra_columns``."""
    return searches.select(
        *REQUEST_KEY, *extra_columns, F.posexplode("video_ids").alias("pos", "video_id")
    )


def filter_failed_searches(searches: DataFrame) -> DataFrame:
    """Return the requests that have no listings because a required search page failed."""
    failed_searches = searches.filter(F.isnotnull("search_problem"))
    return failed_searches.select(
        *REQUEST_KEY, F.col("search_problem").alias("reject_reason")
    )
