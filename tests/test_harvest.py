"""Tests for the harvest job and the end-to-end pipeline from API responses to reports."""

import pytest
from pyspark.sql import functions as F

from channelhouse.extraction.records import extract_videos
from channelhouse.extraction.requests import count_rejects_by_reason
from channelhouse.model import (
    ENTITIES,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    RETRY_SCHEMA,
    VIDEO,
)
from channelhouse.plans import end_to_end
from channelhouse.plans.harvest import HarvestError, harvest
from channelhouse.plans.publish import read_report
from channelhouse.sources.lake import Lake, next_record_id, reserve_record_ids
from channelhouse.sources.store import Store, Version
from channelhouse.sources.tables import read_requests, response_table, read_retries
from channelhouse.sources.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    make_api_call,
    make_channel_item,
    make_error_body,
    create_df,
    disable_partition_coalescing,
    make_playlist_item,
    rows,
    count_input_rows,
    make_search_page,
    stopping,
    make_thread_item,
    make_video_item,
    with_defaults,
    write_tables,
)

# Synthetic API responses.
API_CALLS = [
    make_api_call("channels", "sound", make_channel_item("Sound")),
    make_api_call("playlists", "sound"),
    make_search_page("sound", ["v1", "gone", "v1"]),
    make_api_call("videos", "v1", make_video_item("One", tags=["t"], likeCount="5")),
    make_api_call(
        "commentThreads", "v1", make_thread_item("c1"), make_thread_item("c2")
    ),
    make_api_call("videos", "gone"),
    make_api_call("commentThreads", "gone", make_thread_item("c3")),
    make_api_call("channels", "flawed", make_channel_item("Flawed")),
    make_api_call("playlists", "flawed", make_playlist_item("p1")),
    make_search_page("flawed", ["bad", "closed"]),
    make_api_call("videos", "bad", make_video_item("Bad", duration="P1M")),
    make_api_call("commentThreads", "bad", make_thread_item("c4")),
    make_api_call("videos", "closed", make_video_item("Closed")),
    make_api_call("commentThreads", "closed", body=make_error_body("commentsDisabled")),
    make_api_call("channels", "unlisted", make_channel_item("Unlisted")),
    make_api_call("playlists", "unlisted"),
]


@pytest.fixture(scope="module")
def responses(spark):
    calls = [
        {**call, "batch_id": batch_id}
        for batch_id in ("b1", "b2")
        for call in API_CALLS
    ]
    return create_df(spark, RESPONSE_SCHEMA, with_defaults(calls))


@pytest.fixture(scope="module")
def requests(spark):
    first_batch = [
        ("b1", channel_id) for channel_id in ("sound", "sound", "flawed", "unlisted")
    ]
    return create_df(spark, REQUEST_SCHEMA, [*first_batch, ("b2", "sound")])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def get_stored_ids(lake):
    """Return the natural keys in each lake table, ordered by ``record_id``."""
    tables = lake.tables()
    return [
        [key for (key,) in rows(tables[e].orderBy("record_id"), e.key)]
        for e in ENTITIES
    ]


def test_default_mode_writes_nothing_on_rejected_record(
    requests, responses, lake, tmp_path
):
    with pytest.raises(HarvestError, match="reject_reason"):
        harvest(requests, responses, lake)
    assert not (tmp_path / "lake").exists()
    assert harvest(
        requests, responses, lake, ["b2", "b3"], max_videos=1, max_comments=1
    ) == ["b2"]
    assert get_stored_ids(lake) == [["sound"], ["No Playlist Found"], ["v1"], ["c1"]]


def test_quarantines_invalid_records_and_their_children(
    spark, requests, responses, lake
):
    with disable_partition_coalescing(spark):
        harvest(requests, responses, lake, ["b1"], on_error="quarantine")
    assert get_stored_ids(lake) == [
        ["flawed", "sound"],
        ["p1", "No Playlist Found"],
        ["closed", "v1", "v1"],
        ["c1", "c2", "c3", "c1", "c2"],
    ]
    assert sorted(
        rows(lake.quarantine(), "entity", "channel_id", "video_id", "reject_reason")
    ) == [
        ("channel", "unlisted", None, "search call for page 0: missing"),
        ("comment", "flawed", "bad", "its video was rejected"),
        ("comment", "flawed", "closed", "commentThreads call: error"),
        ("video", "flawed", "bad", "videos item: contentDetails.duration is malformed"),
    ]
    columns = ["video_id", *VIDEO.value_columns, "tags"]
    valid_df = extract_videos(responses).filter(~F.col("rejected"))
    assert set(collect_multiset(lake.read(VIDEO), *columns)) == set(
        collect_multiset(valid_df, *columns)
    )


def test_rejected_request_writes_no_records_for_its_channel(requests, responses, lake):
    harvest(requests, responses, lake, ["b1"], on_error="refuse_request")
    assert get_stored_ids(lake)[:3] == [["sound"], ["No Playlist Found"], ["v1", "v1"]]
    assert sorted(rows(lake.request_log().drop("batch_id", "reject_reason"))) == [
        ("flawed", False, 0, 0),
        ("sound", True, 2, 5),
        ("unlisted", False, 0, 0),
    ]


def test_interrupted_harvest_recovers_without_duplicates(requests, responses, lake):
    harvest(requests, responses, lake, ["b1"], on_error="quarantine")
    inventory_before = collect_multiset(lake.inventory())
    with stopping(Version, "commit"):
        harvest(requests, responses, lake)
    assert collect_multiset(lake.inventory()) == inventory_before
    assert harvest(requests, responses, lake) == ["b2"]
    assert harvest(requests, responses, lake) == []
    assert get_stored_ids(lake)[2] == ["closed", "v1", "v1", "v1", "v1"]
    for entity in ENTITIES:
        assert max(collect_multiset(lake.tables()[entity], "record_id").values()) == 1


def test_late_arriving_requests_and_responses_backfill_stored_batch(
    spark, requests, responses, lake, tmp_path
):
    expected_lake = Lake(spark, tmp_path / "whole")
    harvest(requests, responses, expected_lake, ["b1"], on_error="quarantine")
    partial_inputs = requests.filter("channel_id <> 'flawed'"), responses.filter(
        "request_key <> 'v1'"
    )
    harvest(*partial_inputs, lake, ["b1"], on_error="quarantine")
    initial_comments = collect_multiset(lake.tables().comments)
    assert harvest(requests, responses, lake, ["b1"], on_error="quarantine") == ["b1"]
    commit_number = lake.current().number
    assert harvest(requests, responses, lake, ["b1"], on_error="quarantine") == []
    assert lake.current().number == commit_number
    # Rerunning with a subset of the input must not delete stored records.
    harvest(*partial_inputs, lake, ["b1"], on_error="quarantine")
    for read in (Lake.inventory, Lake.quarantine, Lake.request_log):
        assert collect_multiset(read(lake)) == collect_multiset(read(expected_lake))
    assert initial_comments and initial_comments < collect_multiset(
        lake.tables().comments
    )
    assert max(collect_multiset(lake.tables().comments, "record_id").values()) == 1


def test_failed_calls_are_replaced_by_first_successful_retry(
    spark, requests, responses, lake
):
    attempts = [
        make_api_call("commentThreads", "closed", body="{", attempt=1),
        make_api_call(
            "commentThreads", "closed", make_thread_item("third try"), attempt=3
        ),
        make_api_call(
            "commentThreads", "closed", make_thread_item("ninth try"), attempt=9
        ),
        make_api_call(
            "videos", "bad", make_video_item("A bad item is not replaced"), attempt=1
        ),
        make_api_call(
            "videos", "gone", make_video_item("Nor is an empty answer"), attempt=1
        ),
        make_search_page("unlisted", ["v1", "never fetched"], attempt=2),
    ]
    retries = create_df(spark, RETRY_SCHEMA, with_defaults(attempts * 2))
    harvest(requests, responses, lake, ["b1"], on_error="quarantine")
    with stopping(Version, "commit"):
        harvest(
            requests, responses, lake, ["b1"], retries=retries, on_error="quarantine"
        )
    harvest(requests, responses, lake, ["b1"], retries=retries, on_error="quarantine")
    assert sorted(rows(lake.inventory(after_commit=1), "entity", "id")) == [
        ("channel", "unlisted"),
        *[("comment", "c1"), ("comment", "c2"), ("comment", "third try")],
        *[("playlist", "No Playlist Found"), ("video", "v1")],
    ]
    assert collect_multiset(lake.quarantine(), "video_id") == {
        ("bad",): 2,
        ("never fetched",): 2,
    }


def test_retry_limits_response_scans_and_preserves_record_ids(spark, lake, tmp_path):
    edge_case_calls = [
        make_api_call("search", "unlisted", body=None),
        make_api_call("videos", None),
        make_api_call(None, "v1"),
        *API_CALLS,
    ]
    unrelated_calls = [make_api_call("videos", str(i)) for i in range(3000)]
    attempts = [
        make_api_call(
            "commentThreads",
            "closed",
            make_thread_item("late"),
            make_thread_item(None),
            attempt=1,
        ),
        make_api_call(
            "channels",
            "sound",
            make_channel_item("A sound call is not replaced"),
            attempt=1,
        ),
        make_api_call("search", "unlisted", body=None, attempt=1),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        channel_requests=[
            {"channel_id": key} for key in ("sound", "flawed", "unlisted", None) * 2
        ],
        responses=[*API_CALLS, *edge_case_calls, *unrelated_calls],
        retry_responses=attempts * 2,
    )
    inputs = read_requests(spark, data_dir), response_table(spark, data_dir)
    # Offset the ID sequence so that each block of 500 record IDs crosses a multiple of 500.
    version = lake.current()
    reserve_record_ids(version, 495)
    version.commit()

    def count_scans(**options):
        rows_read = count_input_rows(
            spark, lambda: harvest(*inputs, lake, on_error="quarantine", **options)
        )
        return rows_read // len(unrelated_calls)

    # One scan each for the fingerprint and the channel, video and comment calls.
    # Retries add one more scan for the retried calls.
    assert count_scans() <= 4
    assert count_scans(retries=read_retries(spark, data_dir)) <= 5
    assert rows(lake.inventory(after_commit=2), "entity", "id") == [("comment", "late")]
    assert rows(lake.tables(after_commit=2).comments, "record_id") == [(1005,)]
    assert next_record_id(lake.current()) == 495 + 4 * 500
    assert collect_multiset(lake.quarantine(), "video_id") == {
        ("bad",): 2,
        ("closed",): 1,
        (None,): 1,
    }
    assert sorted(rows(lake.request_log().drop("batch_id"))) == [
        ("flawed", True, 1, 1, None),
        ("sound", True, 2, 5, None),
        ("unlisted", False, 0, 0, "search call for page 0: no_body"),
    ]


def test_rejected_request_counts_all_records_under_its_reject_reason(
    requests, responses
):
    without_channel_call = responses.filter(
        "NOT (endpoint = 'channels' AND request_key = 'sound')"
    )
    reject_counts = count_rejects_by_reason(
        requests.filter("batch_id = 'b1'"), without_channel_call
    )
    missing = "channels call: missing"
    malformed = "videos item: contentDetails.duration is malformed"
    assert sorted(rows(reject_counts, "reject_reason", "entity", "records")) == [
        *[(missing, "channel", 1), (missing, "comment", 5)],
        *[(missing, "playlist", 1), (missing, "video", 2)],
        ("commentThreads call: error", "comment", 1),
        ("search call for page 0: missing", "channel", 1),
        ("search call for page 0: missing", "playlist", 1),
        *[(malformed, "comment", 1), (malformed, "video", 1)],
    ]


def test_unknown_on_error_mode_raises(requests, responses, lake):
    with pytest.raises(ValueError, match="on_error"):
        harvest(requests, responses, lake, on_error="ignore")


def test_pipeline_resumes_after_last_completed_step(
    spark, requests, responses, lake, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "wh")
    reports = Store(spark, tmp_path / "reports")
    with stopping(end_to_end, "load"):
        end_to_end.run_all(requests, responses, lake, warehouse, reports)
    harvest_commit = lake.current().number
    most_liked_df = end_to_end.run_all(requests, responses, lake, warehouse, reports)
    assert lake.current().number == harvest_commit
    assert rows(most_liked_df) == [
        ("Sound", "v1", "One", 5),
        ("Flawed", "closed", "Closed", 0),
    ]
    assert rows(read_report(reports, 5)) == [
        ("Sound", "One", 5),
        ("Flawed", "Closed", 0),
    ]
