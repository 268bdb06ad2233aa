"""Tests for API response parsing, search pagination and item flattening."""

import json

import pytest

from channelhouse.extraction import diagnostics, records, search
from channelhouse.extraction.calls import summarize_calls
from channelhouse.model import REQUEST_SCHEMA, RESPONSE_SCHEMA
from channelhouse.sources.landing import land_responses, read_landed
from channelhouse.sources.tables import response_table
from tests.support import (
    collect_multiset,
    make_api_call,
    make_channel_item,
    make_error_body,
    create_df,
    make_playlist_item,
    rows,
    make_search_page,
    make_thread_item,
    make_video_item,
    with_defaults,
)

# All responses in this module are synthetic, including the deliberately malformed ones.


def create_responses_df(spark, *calls):
    return create_df(spark, RESPONSE_SCHEMA, with_defaults(calls))


def asked(spark, *channel_ids):
    return create_df(
        spark, REQUEST_SCHEMA, [("b1", channel_id) for channel_id in channel_ids]
    )


def test_response_body_must_be_single_complete_json_object(spark):
    expected = {
        None: "no_body",
        "{}": "empty",
        ' {"items" : [ ] , "error": null}\n': "empty",
        '{"it\\u0065ms": [{}]}': "ok",
        '{"items": [null]}': "ok",
        '{"items": [{}], "error": {}}': "error",
        make_error_body("quotaExceeded"): "error",
    }
    expected.update(
        dict.fromkeys(["", " ", "null", "7", "[{}]", "{'a': 1}"], "corrupt")
    )
    expected.update(
        dict.fromkeys(['{"items": [', "{} x", "{}{}", "{},{}", "{}]"], "corrupt")
    )
    calls = [make_api_call("videos", repr(body), body=body) for body in expected]
    statuses = dict(
        rows(
            summarize_calls(create_responses_df(spark, *calls)), "request_key", "status"
        )
    )
    assert statuses == {repr(body): status for body, status in expected.items()}


def test_landing_round_trip_preserves_all_values(spark, awkward_dir, tmp_path):
    responses_df = response_table(spark, awkward_dir)
    landing_dir = str(tmp_path / "landing")
    land_responses(responses_df, landing_dir)
    assert collect_multiset(
        read_landed(spark, landing_dir), *responses_df.columns
    ) == collect_multiset(responses_df)


def test_read_landed_prunes_partitions_by_batch_and_endpoint(spark, tmp_path):
    calls = [
        make_api_call("videos", "v1"),
        make_api_call("search", "c1"),
        make_api_call("videos", "v2", batch_id="b2"),
    ]
    land_responses(create_responses_df(spark, *calls), str(tmp_path))
    (tmp_path / "batch_id=b2" / "endpoint=videos" / "damaged.json").write_text("{oops")
    (tmp_path / "batch_id=b1" / "endpoint=search" / "damaged.json").write_text("{oops")
    assert rows(read_landed(spark, str(tmp_path), "b1", "videos"), "request_key") == [
        ("v1",)
    ]


def test_defaults_apply_to_unknown_channels_but_not_failed_calls(spark):
    responses_df = create_responses_df(
        spark,
        make_api_call(
            "channels",
            "found",
            make_channel_item("Alpha", viewCount="007"),
            make_channel_item("second"),
        ),
        make_api_call(
            "playlists", "found", make_playlist_item("p1"), make_playlist_item("p2")
        ),
        make_api_call("channels", "unknown"),
        make_api_call("playlists", "unknown"),
        make_api_call("channels", "broken", body="{oops"),
        make_api_call("playlists", "broken"),
    )
    requests_df = asked(spark, "found", "found", " found", "unknown", "broken")
    result_df = records.extract_channels(requests_df, responses_df).drop(
        "batch_id", "rejected"
    )
    assert sorted(rows(result_df)) == [
        (" found", None, None, None, None, None, None, "channels call: missing"),
        (
            "broken",
            None,
            None,
            None,
            None,
            None,
            "No Playlist Found",
            "channels call: corrupt",
        ),
        ("found", "Alpha", None, 7, "about", None, "p1", None),
        ("unknown", "", 0, 0, "", "", "No Playlist Found", None),
    ]


def test_rejected_video_retains_valid_fields(spark):
    responses_df = create_responses_df(
        spark,
        make_api_call("videos", "bare", make_video_item("Bare")),
        make_api_call(
            "videos",
            "bad",
            make_video_item("Bad", tags=["b", "a", "b"], viewCount="1.5"),
        ),
        make_api_call("videos", "gone"),
    )
    columns = ["video_name", "video_description", "view_count", "comment_count", "tags"]
    reason = "videos item: statistics.viewCount is malformed"
    assert sorted(
        rows(records.extract_videos(responses_df), *columns, "reject_reason")
    ) == [
        ("Bad", "about", None, None, ["b", "a", "b"], reason),
        ("Bare", "about", 0, None, [], None),
    ]


def test_extracts_only_first_ten_threads_of_first_page(spark):
    threads = [
        make_thread_item(f"c{n}", author=None if n == 1 else "") for n in range(12)
    ]
    responses_df = create_responses_df(
        spark,
        make_api_call("commentThreads", "v1", *threads),
        make_api_call("commentThreads", "v1", make_thread_item("later"), page_no=1),
    )
    result_rows = rows(
        records.extract_comments(responses_df),
        "video_id",
        "pos",
        "comment_id",
        "rejected",
    )
    assert sorted(result_rows) == [("v1", n, f"c{n}", n == 1) for n in range(10)]


def test_search_pagination_stops_at_max_videos_last_page_or_failure(spark):
    def make_pages(channel_id, *pages):
        return [
            make_search_page(channel_id, ids, page_no=n, token="t")
            for n, ids in enumerate(pages)
        ]

    responses_df = create_responses_df(
        spark,
        *make_pages("capped", ["a", None, "b"], ["a", "c"]),
        make_api_call(
            "search", "capped", page_no=2, body=make_error_body("backendError")
        ),
        make_search_page("ended", ["a"], token=""),
        make_search_page("ended", ["stray"], page_no=1),
        *make_pages("sparse", *[[]] * 20, ["a"], *[[]] * 20, ["b", "c"]),
        *make_pages("gap", ["a"], []),
        make_search_page("gap", ["b"], page_no=3),
        make_search_page("headless", ["a"], page_no=1),
        make_search_page("not asked for", ["a"]),
    )
    requests_df = asked(spark, "capped", "ended", "sparse", "gap", "headless")
    searches_df = search.follow_search_pages(
        requests_df, responses_df.union(responses_df), max_videos=3
    )
    assert sorted(
        rows(searches_df, "channel_id", "search_pages", "stop_reason", "video_ids")
    ) == [
        ("capped", 2, "cap", ["a", "b", "a"]),
        ("ended", 1, "last_page", ["a"]),
        ("gap", 3, "failed", []),
        ("headless", 1, "failed", []),
        ("sparse", 42, "cap", ["a", "b", "c"]),
    ]
    assert sorted(rows(search.filter_failed_searches(searches_df))) == [
        ("b1", "gap", "search call for page 2: missing"),
        ("b1", "headless", "search call for page 0: missing"),
    ]
    with pytest.raises(ValueError):
        search.follow_search_pages(requests_df, responses_df, max_videos=0)


def test_field_coverage_finds_unknown_fields_at_any_depth(spark):
    first_item = {
        "looks like": '{"an": "object"}',
        "a": {
            "b": {"c": {"d": {"e": {"f": {"g": -1.5e30}}}}},
            "null": None,
            "hollow": {},
        },
        "list": [],
        'q"uote 7': False,
        "long": '\\"' * 50_000,
        "x.y": 1,
        "x": {"y": 2},
    }
    second_item = {"list": [{"inner": 1}], "List": ""}
    body = json.dumps({"items": [first_item, second_item, None]}, indent=1)
    coverage_df = diagnostics.compute_field_coverage(
        create_responses_df(spark, make_api_call("videos", "v1", body=body))
    )
    single_item_paths = [
        "looks like",
        "a.b.c.d.e.f.g",
        'q"uote 7',
        "long",
        "x.y",
        "List",
    ]
    assert sorted(
        rows(coverage_df, "field_path", "items_with", "items_total")
    ) == sorted([("list", 2, 3), *((path, 1, 3) for path in single_item_paths)])
