"""Tests for the ten reports against a small warehouse with hand-computed expected results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from channelhouse.plans.publish import (
    publish_reports,
    list_published_reports,
    read_report,
)
from channelhouse.reports import standard
from channelhouse.reports.menu import REPORTS, get_report_by_number
from channelhouse.sources.store import Store
from channelhouse.sources.tables import read_warehouse_tables
from tests.support import (
    collect_multiset,
    disable_partition_coalescing,
    rows,
    write_tables,
)

CHANNELS = [
    ("UC1", "Alpha", 5000, "PL1"),
    ("UC2", "Beta", 3_000_000_000, "PL2"),
    ("UC3", "Alpha", 70, "No Playlist Found:UC3"),
    ("UC4", "Gamma", 0, "No Playlist Found:UC4"),
]
VIDEO_COLUMNS = (
    "video_id playlist_id video_name published_date view_count like_count dislike_count "
    "comment_count duration_secs"
)
VIDEOS = [
    ("v1", "PL1", "Intro", datetime(2021, 12, 31, 23, 59, 59), 100, 10, 0, 3, 60),
    ("v2", "PL1", "Deep", datetime(2022, 1, 1), 500, 30, 1, 25, 3723),
    ("v3", "PL2", "Intro", datetime(2022, 12, 31, 23, 59, 59), 900, 7, 0, 4, 45),
    ("v4", "PL2", "Live", datetime(2023, 1, 1), 50, 7, 2, 0, 0),
    (
        "v5",
        "No Playlist Found:UC3",
        "Extra",
        datetime(2022, 6, 15, 12),
        70,
        40,
        0,
        25,
        901,
    ),
]
EXPECTED_RESULTS = {
    1: [
        ("Intro", "Alpha"),
        ("Deep", "Alpha"),
        ("Intro", "Beta"),
        ("Live", "Beta"),
        ("Extra", "Alpha"),
    ],
    2: [("Alpha", 3), ("Beta", 2)],
    3: [("Intro", 900), ("Deep", 500), ("Intro", 100), ("Extra", 70), ("Live", 50)],
    4: [("Deep", 25), ("Extra", 25), ("Intro", 4), ("Intro", 3), ("Live", 0)],
    5: [("Alpha", "Extra", 40), ("Beta", "Intro", 7), ("Beta", "Live", 7)],
    6: [
        ("Extra", 40, 0),
        ("Deep", 30, 1),
        ("Intro", 10, 0),
        ("Intro", 7, 0),
        ("Live", 7, 2),
    ],
    7: [("Alpha", 5000), ("Beta", 3_000_000_000), ("Alpha", 70), ("Gamma", 0)],
    8: [("Alpha", "Deep"), ("Beta", "Intro"), ("Alpha", "Extra")],
    9: [("Alpha", Decimal("1561.3333")), ("Beta", Decimal("22.5000"))],
    10: [("Alpha", "Deep", 25), ("Alpha", "Extra", 25), ("Beta", "Intro", 4)],
}


def build_warehouse(spark, folder, channels, videos):
    columns = ("channel_id", "channel_name", "channel_views", "playlist_id")
    channels = [dict(zip(columns, channel)) for channel in channels]
    videos = [dict(zip(VIDEO_COLUMNS.split(), video)) for video in videos]
    data_dir = write_tables(
        folder, wh_channels=channels, wh_playlists=channels, wh_videos=videos
    )
    return read_warehouse_tables(spark, data_dir)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return build_warehouse(spark, tmp_path_factory.mktemp("small"), CHANNELS, VIDEOS)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_matches_expected_results(warehouse, report):
    actual_df = report.labelled(warehouse)
    expected = EXPECTED_RESULTS[report.number]
    assert tuple(actual_df.columns) == report.labels
    assert (
        rows(actual_df) == expected
        if report.ordered
        else collect_multiset(actual_df) == Counter(expected)
    )


def test_year_and_limit_are_configurable(warehouse):
    assert rows(standard.published_in_year(warehouse, 2023)) == [("Beta", "Live")]
    assert rows(standard.top_viewed_videos_with_channel(warehouse, 2)) == [
        (1, "v3", "Intro", 900, "Beta"),
        (2, "v2", "Deep", 500, "Alpha"),
    ]


def test_top_viewed_videos_breaks_ties_by_lowest_id(spark, tmp_path):
    videos = [(f"v{n:02d}", None, str(n), None, 5) for n in reversed(range(11))]
    top_df = standard.top_viewed_videos(build_warehouse(spark, tmp_path, [], videos))
    assert rows(top_df) == [(str(n), 5) for n in range(10)]


def test_case_and_accent_insensitive_collation_is_opt_in(spark, tmp_path):
    names = ["Café", "CAFE", "Cafe\N{COMBINING ACUTE ACCENT}", "cafe "]
    channels = [(f"c{n}", name, 0, f"p{n}") for n, name in enumerate(names)]
    videos = [(f"v{n}", f"p{n}", f"video {n}", None, 1, n) for n in range(4)]
    tables = build_warehouse(spark, tmp_path, channels, videos)
    assert dict(rows(standard.video_count_per_channel(tables))) == dict.fromkeys(
        names, 1
    )
    collated_df = standard.video_count_per_channel(tables, standard.CI_AI_COLLATION)
    assert dict(rows(collated_df)) == {"CAFE": 3, "cafe ": 1}
    assert rows(standard.most_liked_per_channel(tables, standard.CI_AI_COLLATION)) == [
        ("cafe ", "video 3", 3),
        (names[2], "video 2", 2),
    ]


def test_published_reports_preserve_values_and_order(spark, awkward_dir, tmp_path):
    tables = read_warehouse_tables(spark, awkward_dir)
    store = Store(spark, tmp_path)
    with disable_partition_coalescing(spark):
        publish_reports(tables, store)
    for report in REPORTS:
        published_df = read_report(store, report.number)
        expected_df = report.labelled(tables)
        assert tuple(published_df.columns) == report.labels
        assert (
            rows(published_df) == rows(expected_df)
            if report.ordered
            else collect_multiset(published_df) == collect_multiset(expected_df)
        )


def test_republishing_overwrites_only_selected_reports(
    spark, warehouse, empty_dir, tmp_path
):
    store = Store(spark, tmp_path)
    publish_reports(warehouse, store, [1, 7])
    publish_reports(read_warehouse_tables(spark, empty_dir), store, [7])
    assert dict(rows(list_published_reports(store), "report_no", "row_count")) == {
        1: 5,
        7: 0,
    }
    with pytest.raises(LookupError):
        read_report(store, 2)


def test_unknown_report_numbers_are_rejected(spark, warehouse, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ValueError, match="no report 11"):
        publish_reports(warehouse, store, [1, 11])
    with pytest.raises(ValueError):
        get_report_by_number(0)
    assert not store.exists()
