"""Extraction queries over the ``channel_requests`` and ``responses`` tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from channelhouse.extraction import conversions, diagnostics, records, search
from channelhouse.extraction.calls import summarize_calls
from channelhouse.sources.landing import land_responses, read_landed
from channelhouse.sources.scratch import checkpoint, new_scratch_path
from channelhouse.sources.tables import read_requests, response_table

log = logging.getLogger(__name__)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON files, read them back and return the status of each call."""
    landing_dir = new_scratch_path(spark, "landing")
    land_responses(response_table(spark, data_dir), landing_dir)
    return summarize_calls(read_landed(spark, landing_dir))


def extract_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened record per requested channel."""
    return records.extract_channels(
        read_requests(spark, data_dir), response_table(spark, data_dir)
    )


def extract_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first playlist of each requested channel."""
    requests = read_requests(spark, data_dir)
    responses = response_table(spark, data_dir)
    return records.extract_playlists(requests, responses)


def list_channel_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos in each request's search results and quarantine failed searches."""
    requests = read_requests(spark, data_dir)
    responses = response_table(spark, data_dir)
    searches = checkpoint(search.follow_search_pages(requests, responses))
    quarantine_path = new_scratch_path(spark, "failed-searches")
    search.filter_failed_searches(searches).write.parquet(quarantine_path)
    log.info("requests whose search failed are in %s", quarantine_path)
    return search.explode_video_listings(searches)


def extract_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per fetched video, with a reject reason if it is invalid."""
    return records.extract_videos(response_table(spark, data_dir))


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first ten comment threads as typed records, with any reject reasons."""
    return records.extract_comments(response_table(spark, data_dir))


def normalize_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every channel and video counter as raw text and as an integer."""
    return conversions.normalize_counters(response_table(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every publication time as raw text and as a timestamp without time zone."""
    return conversions.normalize_timestamps(response_table(spark, data_dir))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every video duration as raw text and in seconds."""
    return conversions.normalize_durations(response_table(spark, data_dir))


def harvest_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required calls that should be retried."""
    return diagnostics.find_calls_to_retry(
        read_requests(spark, data_dir), response_table(spark, data_dir)
    )


def harvest_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's API call count and the reason its search stopped."""
    return diagnostics.count_api_calls(
        read_requests(spark, data_dir), response_table(spark, data_dir)
    )


def response_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are present in response items, to detect API schema drift early."""
    return diagnostics.compute_field_coverage(response_table(spark, data_dir))
