"""Tests for streaming jobs under controlled arrival orders, restarts and replays."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelhouse.loading.keys import find_broken_links
from channelhouse.model import COMMENT, REQUEST_KEY, RESPONSE_SCHEMA, VIDEO, Tables
from channelhouse.sources.lake import Lake
from channelhouse.sources.rewrite import compact_writes, remove_rows
from channelhouse.sources.store import Store, Version
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming import extraction
from channelhouse.streaming.bursts import read_bursts, start_bursts
from channelhouse.streaming.call_health import CALL_HEALTH, start_call_health
from channelhouse.streaming.channel_totals import CHANNEL_TOTALS, start_channel_totals
from channelhouse.streaming.comment_load import (
    start_comment_load,
    read_streamed_comments,
)
from channelhouse.streaming.daily_comments import DAILY_COMMENTS, start_daily_comments
from channelhouse.streaming.harvest import (
    load_new_lake_commits,
    start_harvest,
    waiting_comments,
)
from channelhouse.streaming.keyed_table import KeyedTable
from channelhouse.streaming.runner import read_file_stream
from tests.support import (
    BASE_TIMESTAMP,
    SCHEMAS,
    create_arrow_table,
    collect_multiset,
    make_api_call,
    make_channel_item,
    make_error_body,
    create_df,
    make_playlist_item,
    rows,
    count_input_rows,
    count_shuffle_write_rows,
    make_search_page,
    make_thread_item,
    make_video_item,
    with_defaults,
    write_tables,
)

# All responses and comments in this module, including the malformed ones, are synthetic test data.


class StreamHarness:
    """Run a job on a landing directory. Each ``land`` restarts it, so it resumes from storage."""

    def __init__(self, spark, folder, schema, start_job):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.start_job = start_job
        folder.mkdir()

    def land(self, *records, crash=None):
        """Write and process an input file, optionally crashing once ``before`` or ``after`` commit."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(self.schema, with_defaults(records)),
            self.folder / file_name,
        )
        original_commit = Version.commit

        def crashing_commit(version):
            if crash == "after":
                original_commit(version)
            raise InterruptedError

        if crash:
            with patch.object(Version, "commit", crashing_commit):
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    self._run()
        self._run()

    def _run(self):
        self.start_job(
            read_file_stream(self.spark, str(self.folder), self.schema)
        ).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    def build_harness(schema, start_job, *args):
        return StreamHarness(
            spark, tmp_path / "in", schema, lambda stream: start_job(stream, *args)
        )

    return build_harness


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture
def tables(spark, tmp_path):
    """Return warehouse tables with one channel, playlist, video and comment."""
    records = [
        {"channel_id": "a", "playlist_id": "p", "video_id": "v", "comment_id": "old"}
    ]
    records_by_table = dict.fromkeys(
        ["wh_channels", "wh_playlists", "wh_videos", "wh_comments"], records
    )
    return read_warehouse_tables(
        spark, write_tables(tmp_path / "tables", **records_by_table)
    )


def make_comment(seconds, **columns):
    return {"video_id": "v", "comment_published_date": timestamp_at(seconds), **columns}


def timestamp_at(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def test_video_extraction_deduplicates_late_duplicate_calls(spark, tmp_path, feed):
    lake = Lake(spark, tmp_path / "lake")
    harness = feed(RESPONSE_SCHEMA, extraction.start_video_extraction, lake)
    valid_call = make_api_call("videos", "v1", make_video_item("One"))
    corrupt_call = make_api_call("videos", "v2", body="{")
    harness.land(valid_call, valid_call, corrupt_call, crash="before")
    harness.land(
        valid_call, corrupt_call, {**valid_call, "batch_id": "b2"}, crash="after"
    )
    videos_df = lake.tables().videos
    assert sorted(rows(videos_df, "batch_id", "video_id")) == [
        ("b1", "v1"),
        ("b2", "v1"),
    ]
    assert len(collect_multiset(videos_df, "record_id")) == 2
    assert rows(lake.quarantine(), "video_id", "reject_reason") == [
        ("v2", "videos call: corrupt")
    ]


def test_comments_are_buffered_until_their_video_arrives(spark, tmp_path, feed):
    lake = Lake(spark, tmp_path / "lake")
    harness = feed(RESPONSE_SCHEMA, extraction.start_comment_extraction, lake)
    thread_without_id = make_thread_item(None)
    threads = {
        v: make_api_call(
            "commentThreads", v, thread_without_id, make_thread_item(f"on {v}")
        )
        for v in "abc"
    }
    videos = {
        v: make_api_call("videos", v, make_video_item(None if v == "c" else v.upper()))
        for v in "abc"
    }
    harness.land(
        threads["a"], videos["b"], threads["c"], {**videos["a"], "batch_id": "b2"}
    )
    assert rows(extraction.read_released_comments(lake)) == []
    harness.land(videos["a"], threads["b"], videos["c"], crash="after")
    harness.land(*threads.values(), *videos.values())
    released = rows(
        extraction.read_released_comments(lake), "pos", "comment_id", "video_name"
    )
    assert sorted(released) == [(1, "on a", "A"), (1, "on b", "B")]


def test_earlier_record_replaces_only_streamed_comments(spark, tmp_path, feed, tables):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.restore(tables)
    harness = feed(COMMENT.lake_schema, start_comment_load, warehouse)

    def collect_stored_comments():
        reader = spark.read.option("basePath", f"{warehouse.root}/comments")
        comments_df = reader.parquet(*warehouse.current().folders("comments"))
        return sorted(rows(comments_df, "comment_id", "batch_id"))

    harness.land(
        *(make_comment(0, comment_id=key, batch_id="b5") for key in ("c1", "c2", None))
    )
    assert collect_stored_comments() == [("c1", "b5"), ("c2", "b5"), ("old", "b1")]
    harness.land(
        make_comment(0, comment_id="c1", batch_id="b4"),
        make_comment(0, comment_id="c2", batch_id="b6"),
        make_comment(0, comment_id="c2", batch_id="b0", video_id="gone"),
        make_comment(0, comment_id="old", batch_id="b0"),
        crash="before",
    )
    assert collect_stored_comments() == [("c1", "b4"), ("c2", "b5"), ("old", "b1")]
    reasons = rows(warehouse.quarantine(), "reason")
    assert sorted(reasons) == [("id is null",), ("video gone is not loaded",)]


def test_existing_comments_are_scanned_only_to_check_new_ids(spark, tmp_path, feed):
    existing_comments = [make_comment(0, comment_id=str(n // 2)) for n in range(3000)]
    data_dir = write_tables(
        tmp_path / "tables",
        wh_videos=[{"video_id": "v"}],
        wh_comments=existing_comments,
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.restore(read_warehouse_tables(spark, data_dir))
    harness = feed(COMMENT.lake_schema, start_comment_load, warehouse)

    def collect_streamed_comments():
        return collect_multiset(
            read_streamed_comments(warehouse), "comment_id", "batch_id", "comment_text"
        )

    harness.land(
        make_comment(0),
        make_comment(0, comment_id="c1", video_id=None),
        make_comment(0, comment_id="0"),
    )
    assert collect_streamed_comments() == {}
    batch_ids = {"c1": "", "c2": "b 5%/:", "c3": "b 6%/:"}
    harness.land(
        *(
            make_comment(
                0, comment_id=key, batch_id=batch_id, record_id=9, comment_text="later"
            )
            for key, batch_id in batch_ids.items()
        )
    )
    earlier_records = [
        make_comment(0, comment_id=key, batch_id=batch_ids[key]) for key in ("c1", "c2")
    ] * 2
    assert count_input_rows(spark, lambda: harness.land(*earlier_records)) < 1.5 * len(
        existing_comments
    )
    assert count_input_rows(spark, collect_streamed_comments) == 3
    expected = {
        ("c1", "", None): 1,
        ("c2", "b 5%/:", None): 1,
        ("c3", "b 6%/:", "later"): 1,
    }
    assert collect_streamed_comments() == expected

    version = warehouse.current()
    compact_writes(version, COMMENT.table, fanout=2)
    version.commit()
    assert len(version.folders(COMMENT.table)) == 1
    assert collect_streamed_comments() == expected


def test_channel_totals_handle_decreasing_counters_and_reassigned_videos(feed, store):
    def make_snapshot(video_id, channel_id, seconds, count):
        counters = dict.fromkeys(["view_count", "like_count", "duration_secs"], count)
        key = {"video_id": video_id, "channel_id": channel_id}
        return {**key, "harvested_at": timestamp_at(seconds), **counters}

    harness = feed(VIDEO.lake_schema, start_channel_totals, store)
    harness.land(make_snapshot("v1", "a", 1, 10), make_snapshot("v2", "b", 1, 90))
    harness.land(
        make_snapshot("v1", "b", 2, 4), make_snapshot("v2", "b", 2, 7), crash="after"
    )
    assert rows(CHANNEL_TOTALS.read(store.current())) == [
        ("b", 2, 11, 7, Decimal("5.5"))
    ]
    harness.land(
        make_snapshot("v1", "a", 3, None), make_snapshot("v2", "late", 0, 1000)
    )
    assert sorted(rows(CHANNEL_TOTALS.read(store.current()))) == [
        ("a", 1, 0, None, None),
        ("b", 1, 7, 7, Decimal(7)),
    ]


def test_daily_comments_count_distinct_authors_across_micro_batches(
    feed, store, tables
):
    harness = feed(
        COMMENT.warehouse_schema, start_daily_comments, lambda: tables, store
    )
    harness.land(
        *(make_comment(0, comment_author=author) for author in ("@x", "", None))
    )
    harness.land(
        *(make_comment(9, comment_author=author) for author in ("@x", "@X")),
        crash="after",
    )
    assert rows(DAILY_COMMENTS.read(store.current())) == [
        ("a", BASE_TIMESTAMP.date(), 5, 2)
    ]


def test_call_health_counts_each_call_once(feed, store):
    harness = feed(RESPONSE_SCHEMA, start_call_health, store)
    failed_call = make_api_call("videos", "v1", body=make_error_body("quotaExceeded"))
    harness.land(failed_call, failed_call)
    harness.land(
        failed_call,
        make_api_call("videos", "v2", fetched_at=timestamp_at(3599)),
        crash="after",
    )
    assert rows(CALL_HEALTH.read(store.current())) == [
        ("videos", BASE_TIMESTAMP, 2, 1, 1, 1, 0.5)
    ]


def test_file_with_old_modification_time_is_processed(feed, store):
    harness = feed(RESPONSE_SCHEMA, start_call_health, store)
    harness.land(make_api_call("videos", "v1"))
    old_file = harness.folder / "old.parquet"
    one_year_ago = time.time() - 365 * 86_400
    pq.write_table(
        create_arrow_table(
            RESPONSE_SCHEMA, with_defaults([make_api_call("videos", "v2")])
        ),
        old_file,
    )
    os.utime(old_file, (one_year_ago, one_year_ago))
    harness.land()
    assert rows(CALL_HEALTH.read(store.current()), "call_count") == [(2,)]


def test_late_comment_merges_two_bursts(feed, store):
    harness = feed(COMMENT.warehouse_schema, start_bursts, store)
    harness.land(
        make_comment(0),
        make_comment(3600),
        make_comment(3600),
        make_comment(5400.000001),
    )
    assert read_bursts(store).count() == 3
    harness.land(make_comment(1800), make_comment(-60), crash="before")
    assert sorted(rows(read_bursts(store))) == [
        ("v", timestamp_at(-60), timestamp_at(3600), 5),
        ("v", timestamp_at(5400.000001), timestamp_at(5400.000001), 1),
    ]


def test_burst_spanning_quarter_boundary_is_extended_from_either_side(feed, store):
    boundary_secs = (datetime(2024, 4, 1) - BASE_TIMESTAMP).total_seconds()
    harness = feed(COMMENT.warehouse_schema, start_bursts, store)
    harness.land(
        *(
            make_comment(boundary_secs + offset)
            for offset in (-3000, -1500, 0, 1500, 3000)
        )
    )
    harness.land(make_comment(boundary_secs + 4500))
    harness.land(make_comment(boundary_secs - 4500))
    assert rows(read_bursts(store)) == [
        ("v", timestamp_at(boundary_secs - 4500), timestamp_at(boundary_secs + 4500), 7)
    ]


def test_harvest_stream_resolves_foreign_keys_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    def start_job(landed):
        requests_df = landed.filter("endpoint IS NULL").select(REQUEST_KEY)
        responses_df = landed.filter("endpoint IS NOT NULL").drop("channel_id")
        return start_harvest(requests_df, responses_df, lake, warehouse)

    def make_channel_records(name, batch_id):
        records = [
            make_api_call("channels", name, make_channel_item(name)),
            make_search_page(name, ["v"]),
        ]
        records += [
            make_api_call("playlists", name, make_playlist_item(f"of {name}")),
            {"channel_id": name},
        ]
        return [{**row, "batch_id": batch_id} for row in records]

    lake = Lake(spark, tmp_path / "lake")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    harness = feed(f"{RESPONSE_SCHEMA}, channel_id string", start_job)
    *calls_for_a, request_for_a = make_channel_records("a", "b2")
    unknown_video_calls = [
        make_api_call("videos", "v"),
        make_api_call("commentThreads", "v", make_thread_item("c")),
    ]
    harness.land(
        *make_channel_records("z", "b1"),
        *unknown_video_calls,
        *make_channel_records("b", "b2"),
        *calls_for_a,
        crash="after",
    )
    assert rows(waiting_comments(warehouse), "video_id") == [("v",)]
    assert collect_multiset(lake.quarantine(), "channel_id") == {("b",): 2}

    harness.land(
        make_api_call("videos", "v", make_video_item("V"), batch_id="b2"),
        *make_channel_records("z", "b1"),
    )
    assert rows(warehouse.tables().videos, "playlist_id") == [("of b",)]
    assert rows(warehouse.tables().comments, "comment_id", "batch_id") == [("c", "b1")]
    harness.land(request_for_a)
    assert rows(warehouse.tables().videos, "playlist_id") == [("of a",)]
    assert (
        rows(find_broken_links(warehouse.tables()))
        == rows(waiting_comments(warehouse))
        == []
    )
    assert list(collect_multiset(lake.inventory()).values()) == [1] * 9


def harvest_mixed_feed(landed, lake, warehouse):
    requests_df = landed.filter("endpoint IS NULL").select(REQUEST_KEY)
    responses_df = landed.filter("endpoint IS NOT NULL").drop("channel_id")
    return start_harvest(requests_df, responses_df, lake, warehouse)


def test_harvest_stream_scans_landed_calls_once_for_all_endpoints(
    spark, tmp_path, feed
):
    lake = Lake(spark, tmp_path / "lake")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    calls_without_sections = [
        make_api_call("channels", "a", make_channel_item("A")),
        make_api_call("playlists", "a"),
    ]
    version = lake.current()
    version.append(
        "landed_calls",
        create_df(spark, RESPONSE_SCHEMA, with_defaults(calls_without_sections)),
    )
    version.commit()
    required_calls = [
        make_search_page("a", ["v"]),
        make_api_call("videos", "v", make_video_item("V")),
    ]
    edge_case_calls = [
        make_api_call("commentThreads", "v", body=None),
        make_api_call("captions", "v"),
        make_api_call("", "v"),
        *required_calls,
    ]
    unrelated_calls = [make_api_call("videos", str(n)) for n in range(3000)]
    harness = feed(
        f"{RESPONSE_SCHEMA}, channel_id string", harvest_mixed_feed, lake, warehouse
    )

    rows_read = count_input_rows(
        spark,
        lambda: harness.land(
            {"channel_id": "a"}, *required_calls, *edge_case_calls, *unrelated_calls
        ),
    )
    # Two scans by the input stream, then one each to list batches, store calls and harvest them.
    assert rows_read < 6 * len(unrelated_calls)
    assert sorted(rows(warehouse.tables().inventory(), "entity", "name")) == [
        ("channel", "A"),
        ("playlist", ""),
        ("video", "V"),
    ]
    assert rows(lake.quarantine(), "reject_reason") == [
        ("commentThreads call: no_body",)
    ]

    version = lake.current()
    remove_rows(
        version, "landed_calls", create_df(spark, "request_key string", [("0",)])
    )
    expected_calls = with_defaults(
        [
            *calls_without_sections,
            *required_calls,
            *edge_case_calls,
            *unrelated_calls[1:],
        ]
    )
    landed_df = version.read("landed_calls", RESPONSE_SCHEMA)
    assert collect_multiset(landed_df) == collect_multiset(
        create_df(spark, RESPONSE_SCHEMA, expected_calls)
    )


def test_pending_comments_are_fetched_in_one_scan_of_earlier_commits(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    pending = [
        make_comment(0, comment_id="c", comment_text=text) for text in (None, "repeat")
    ]
    orphans = [make_comment(0, comment_id=str(n), video_id="gone") for n in range(4000)]

    def append_to_lake(dir_name, **records_by_table):
        lake.append(
            read_lake_tables(
                spark, write_tables(tmp_path / dir_name, **records_by_table)
            )
        )

    append_to_lake("first", lake_comments=[*pending, *orphans[:2000]])
    load_new_lake_commits(lake, warehouse)
    append_to_lake(
        "second", lake_comments=[*pending, *orphans], lake_videos=[{"video_id": "v"}]
    )
    # Pending keys and earlier comments are scanned once each; new comments twice (IDs, full rows).
    assert (
        count_input_rows(spark, lambda: load_new_lake_commits(lake, warehouse))
        < 4.5 * 2000
    )
    assert rows(warehouse.tables().comments, "comment_id", "comment_text") == [
        ("c", None)
    ]
    assert collect_multiset(waiting_comments(warehouse), "video_id") == {
        ("gone",): 4000
    }


@pytest.mark.parametrize(
    "job", ["bursts", "daily_comments", "channel_totals", "comment_load"]
)
def test_micro_batch_shuffle_does_not_grow_with_state_size(spark, tmp_path, job):
    def generate_records(start, end):
        column_exprs = {
            **dict.fromkeys(
                ["channel_id", "playlist_id", "video_id"], "string(id % 100000)"
            ),
            **dict.fromkeys(["comment_id", "comment_author"], "string(id)"),
            **{"record_id": "id", "batch_id": "'b1'"},
            "comment_published_date": "timestamp_ntz '2020-01-01' + make_dt_interval(id % 1000)",
        }
        schema = StructType.fromDDL(", ".join(SCHEMAS.values()))
        columns = {
            f.name: F.expr(column_exprs.get(f.name, "NULL")).cast(f.dataType)
            for f in schema
        }
        return spark.range(start, end, 1, 1).withColumns(columns)

    def count_shuffled_rows(state_size):
        folder = str(tmp_path / f"in{state_size}")
        initial_df = generate_records(0, state_size)
        warehouse = Warehouse(spark, tmp_path / f"warehouse{state_size}")
        warehouse.restore(Tables(lambda entity: initial_df))
        store = Store(spark, tmp_path / f"out{state_size}")
        start_job, *args = {
            "bursts": (start_bursts, store),
            "daily_comments": (start_daily_comments, warehouse.tables, store),
            "channel_totals": (start_channel_totals, store),
            "comment_load": (start_comment_load, warehouse),
        }[job]

        def ingest(batch_df):
            batch_df.write.parquet(folder, mode="append")
            start_job(
                read_file_stream(spark, folder, initial_df.schema), *args
            ).awaitTermination()

        ingest(initial_df)
        return count_shuffle_write_rows(
            spark, lambda: ingest(generate_records(100_000, 100_080))
        )

    assert 0 < count_shuffled_rows(20_000) < 1.1 * count_shuffled_rows(2000)


def test_keyed_table_compaction_preserves_contents(spark, store):
    table = KeyedTable("pairs", "key string, value bigint", keys=("key",), fanout=3)
    steps = [
        ([("a", 1, False), (None, 1, False), ("c", 1, True)], {"a": 1, None: 1}),
        ([("a", None, True), ("b", 2, False)], {"b": 2, None: 1}),
        ([(None, 3, False)], {"b": 2, None: 3}),
        ([("a", 4, False), ("b", None, True)], {"a": 4, None: 3}),
    ]
    for changes, expected in steps:
        version = store.current()
        table.upsert(
            version, create_df(spark, f"{table.schema}, deleted boolean", changes)
        )
        version.commit()
        assert collect_multiset(table.read(store.current())) == dict.fromkeys(
            expected.items(), 1
        )
        assert len(version.folders("pairs")) <= 2
