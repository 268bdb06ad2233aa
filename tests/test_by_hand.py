"""Test analytics and audit queries on small inputs with hand-computed expected results.

All rows, including the video comments, are synthetic.
"""

from datetime import date, datetime, timedelta
from math import log

import pytest

from channelhouse.analytics import queries as analytics
from channelhouse.loading import queries as loading
from tests.support import BASE_TIMESTAMP, assert_same_rows, rows, write_tables

BASE_DATE = BASE_TIMESTAMP.date()


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its result.

    By default, channels a, b and c each have one playlist and one video with the channel's ID.
    """

    def assert_query_result(query, expected, **tables):
        default_rows = [
            dict.fromkeys(["channel_id", "playlist_id", "video_id"], name)
            for name in "abc"
        ]
        defaults = dict.fromkeys(
            ["wh_channels", "wh_playlists", "wh_videos"], default_rows
        )
        assert_same_rows(
            rows(query(spark, write_tables(tmp_path, **defaults | tables))), expected
        )

    return assert_query_result


def table(columns, *values, **shared):
    """Build row dicts from tuples. Video IDs default to v0, v1, ... and comment IDs to c0, c1, ..."""
    return [
        {
            "video_id": f"v{i}",
            "comment_id": f"c{i}",
            **shared,
            **dict(zip(columns.split(), row)),
        }
        for i, row in enumerate(
            row if isinstance(row, tuple) else (row,) for row in values
        )
    ]


def timestamp_after(**offset):
    return BASE_TIMESTAMP + timedelta(**offset)


def week_start_date(week_offset):
    return BASE_DATE + timedelta(weeks=week_offset)


def test_scorecard_author_count_excludes_empty_and_null_authors(expect):
    expect(
        analytics.channel_scorecard,
        [
            ("a", None, None, 50, 2, 100, 7, 3, 4, 1, BASE_TIMESTAMP, 0.1, 2.0),
            ("b", None, None, 0, 0, 0, 0, 0, 0, 0, None, None, None),
        ],
        wh_channels=table("channel_id channel_views", ("a", 50), ("b", 0)),
        wh_videos=table(
            "view_count like_count comment_count published_date",
            *[(100, None, 3, BASE_TIMESTAMP), (None, 7, None, None)],
            playlist_id="a",
        ),
        wh_comments=table("comment_author", "@x", "@x", "", None, video_id="v0"),
    )


def test_top_videos_break_ties_by_id_and_report_share_of_total_views(expect):
    expect(
        analytics.top_videos_per_channel,
        [
            ("a", 1, "v3", None, 4, 0.4),
            ("a", 2, "v0", None, 2, 0.2),
            ("a", 3, "v1", None, 2, 0.2),
        ],
        wh_videos=table("view_count", 2, 2, 2, 4, None, playlist_id="a"),
    )


def test_rollup_splits_at_year_boundary(expect):
    new_year = datetime(2023, 1, 1)
    expect(
        analytics.publishing_rollup,
        [
            *[("month", "a", 2022, 12, 1, 5, 0), ("month", "a", 2023, 1, 1, 0, 60)],
            *[("year", "a", 2022, None, 1, 5, 0), ("year", "a", 2023, None, 1, 0, 60)],
            *[
                ("channel", "a", None, None, 2, 5, 60),
                ("all", None, None, None, 2, 5, 60),
            ],
        ],
        wh_videos=table(
            "published_date view_count duration_secs",
            *[
                (new_year - timedelta(microseconds=1), 5, None),
                (new_year, None, 60),
                (None, 9, 9),
            ],
            playlist_id="a",
        ),
    )


def test_upload_streak_spans_iso_week_53_and_year_boundary(expect):
    days = [(2020, 12, 27), (2020, 12, 28), (2021, 1, 10), (2021, 1, 10), (2021, 1, 18)]
    expect(
        analytics.upload_cadence,
        [("a", 5, 4.5 * 86_400, 13.0 * 86_400, 3)],
        wh_videos=table(
            "published_date", *(datetime(*day) for day in days), playlist_id="a"
        ),
    )


def test_keywords_count_repeats_and_are_accent_sensitive(expect):
    expect(
        analytics.channel_keywords,
        [
            *[("a", 1, "café", 2, 1, 2 * log(2)), ("a", 2, "the", 1, 2, 0.0)],
            *[("b", 1, "cafe", 1, 1, log(2)), ("b", 2, "the", 1, 2, 0.0)],
        ],
        wh_videos=table(
            "playlist_id video_name",
            ("a", "The CAFÉ-café"),
            ("b", "the cafe"),
            ("c", "?!"),
        ),
    )


def test_duration_bands_treat_one_hour_as_long_and_zero_as_unknown(expect):
    expect(
        analytics.duration_band_engagement,
        [
            *[("unknown", None, 2, 2.5, 0.5), ("under_1m", None, 1, 0.0, None)],
            *[("under_4m", None, 1, None, None), ("under_1h", None, 1, 4.0, 0.25)],
            ("long", None, 1, 8.0, 0.0),
        ],
        wh_videos=table(
            "duration_secs view_count like_count",
            *[
                (0, 2, 1),
                (None, 3, None),
                (59, 0, 5),
                (60, None, 1),
                (3599, 4, 1),
                (3600, 8, 0),
            ],
        ),
    )


def test_slot_performance_is_relative_to_channel_geometric_mean(expect):
    expect(
        analytics.publish_slot_performance,
        [(1, 12, 1, 0.1), (7, 23, 1, 10.0), (1, 13, 1, 1.0)],
        wh_videos=table(
            "playlist_id published_date view_count",
            *[
                ("a", BASE_TIMESTAMP, 0),
                ("a", timestamp_after(hours=-13), 99),
                ("a", BASE_TIMESTAMP, -1),
            ],
            ("b", timestamp_after(hours=1), 5000),
        ),
    )


def test_breakout_threshold_includes_exactly_ten_times_median(expect):
    expect(
        analytics.breakout_videos,
        [("v5", "a", None, 25, 2.5, 10.0)],
        wh_videos=table(
            "playlist_id view_count",
            *(("a", views) for views in (0, 1, 2, 3, 24, 25)),
            *(("b", views) for views in (1, 1, 1, 99, None)),
        ),
    )


def test_weekly_subscribers_forward_fill_missing_weeks(expect):
    expect(
        analytics.weekly_subscribers,
        [
            *[
                ("a", week_start_date(-1), 10, True, None),
                ("a", week_start_date(0), 8, True, -2),
            ],
            *[
                ("a", week_start_date(1), 8, False, 0),
                ("b", week_start_date(1), 1, True, None),
            ],
        ],
        lake_channels=table(
            "channel_id harvested_at subscription_count",
            *[
                ("a", timestamp_after(hours=-12, seconds=-1), 10),
                ("a", timestamp_after(hours=-12), 7),
            ],
            *[
                ("a", timestamp_after(hours=-12), 8),
                ("a", timestamp_after(weeks=5), None),
                ("b", timestamp_after(weeks=1), 1),
            ],
        ),
    )


def test_view_growth_uses_latest_record_per_timestamp(expect):
    expect(
        analytics.video_view_growth,
        [("v", timestamp_after(hours=12), BASE_TIMESTAMP, -10, None, -20.0)],
        lake_videos=table(
            "harvested_at view_count like_count",
            *[
                (timestamp_after(hours=12), 90, 4),
                (BASE_TIMESTAMP, 1, 1),
                (BASE_TIMESTAMP, 100, None),
                (timestamp_after(days=1), None, 9),
            ],
            video_id="v",
        ),
    )


def test_trending_requires_100_views_and_averages_growth_per_week(expect):
    expect(
        analytics.trending_videos,
        [(week_start_date(2), 1, "x", 100, 300, 1.0)],
        lake_videos=table(
            "video_id harvested_at view_count",
            *[
                ("x", timestamp_after(days=6), 100),
                ("x", timestamp_after(days=14), 300),
            ],
            *[("y", BASE_TIMESTAMP, 99), ("y", timestamp_after(days=7), 9000)],
            *[("z", BASE_TIMESTAMP, 500), ("z", timestamp_after(days=7), 500)],
        ),
    )


def test_catalog_changes_detect_dropped_and_re_added_video(expect):
    expect(
        analytics.catalog_changes,
        [("a", "b3", "x", "b1", "dropped"), ("a", "b4", "x", "b3", "added")],
        lake_videos=table(
            "batch_id video_id channel_id",
            *[("b1", "x", "a"), ("b1", "x", "a"), ("b1", "y", "a"), ("b2", "x", None)],
            *[("b2", "y", "b"), ("b3", "y", "a"), ("b4", "x", "a"), ("b4", "y", "a")],
        ),
    )


def test_tag_performance_normalizes_tags_and_uses_latest_records(expect):
    expect(
        analytics.tag_performance,
        [("diy", 2, 1, 10, 3, 0.3), ("d iy", 1, 0, 0, 2, None)],
        lake_videos=table(
            "video_id channel_id view_count like_count tags",
            *[
                ("x", "a", 99, 99, ["old"]),
                ("x", "a", 10, 1, [" DIY ", "diy", "", None]),
            ],
            ("y", None, None, 2, ["Diy", "d iy"]),
        ),
    )


def test_tag_pairs_require_three_videos(expect):
    tag_lists = [["b", "a"], ["a", "B", "c"], ["a", "b", "c"], ["a"], ["d"], [""], None]
    expect(
        analytics.tag_pairs,
        [("a", "b", 3, 4, 3, 1.25)],
        lake_videos=table("tags", *tag_lists),
    )


def test_coverage_ratio_can_exceed_one_and_is_null_for_zero_count(expect):
    expect(
        analytics.comment_coverage,
        [
            ("v0", None, 1, 2, -1, 2.0),
            ("v1", None, 0, 0, 0, None),
            ("v2", None, None, 1, None, None),
        ],
        wh_videos=table("comment_count", 1, 0, None),
        wh_comments=table("video_id", "v0", "v0", "v2", None, "gone"),
    )


def test_first_day_window_excludes_delay_of_86400_seconds(expect):
    timestamps = (timestamp_after(seconds=delay) for delay in (-1, 0, 86_399.5, 86_400))
    expect(
        analytics.comment_delay_per_video,
        [("v0", 4, -1.0, 43_199.75, 2)],
        wh_videos=table("published_date", BASE_TIMESTAMP),
        wh_comments=table("comment_published_date", *timestamps, None, video_id="v0"),
    )


def test_peak_hour_window_excludes_comment_at_3600_seconds(expect):
    timestamps = (
        timestamp_after(seconds=offset)
        for offset in (0, 0, 3600, 3600, 7199.999999, 9000, 9000)
    )
    expect(
        analytics.peak_comment_hour,
        [("gone", timestamp_after(hours=1), 3, 7)],
        wh_comments=table("comment_published_date", *timestamps, video_id="gone"),
    )


def test_campaign_requires_twenty_code_points_and_three_channels(expect):
    expect(
        analytics.pasted_comment_campaigns,
        [("twenty letters here!", 3, 3, 3, 1, BASE_TIMESTAMP, BASE_TIMESTAMP)],
        wh_comments=table(
            "video_id comment_text comment_author comment_published_date",
            *[
                ("a", " Twenty\tletters here!", "@x", BASE_TIMESTAMP),
                ("b", "twenty \nletters HERE!", ""),
            ],
            *[
                ("c", "twenty letters here!"),
                *((name, "nineteen letters 😀!") for name in "abc"),
            ],
            *(
                (name, "in two channels only, and in none")
                for name in ("a", "a", "b", "gone")
            ),
        ),
    )


def test_top_commenters_are_case_sensitive_and_break_ties_by_code_point(expect):
    expect(
        analytics.top_commenters_per_channel,
        [
            ("a", rank, name, 1 + (name == "z"), 1, None)
            for rank, name in enumerate("zZabc", 1)
        ],
        wh_comments=table("comment_author", *"dcbazZz", "", "", "", None, video_id="a"),
    )


def test_retention_counts_calendar_months(expect):
    december = date(2022, 12, 1)
    expect(
        analytics.commenter_retention,
        [(december, 0, 2, 2, 1.0), (december, 1, 1, 2, 0.5), (december, 13, 1, 2, 0.5)],
        wh_comments=table(
            "comment_author comment_published_date",
            *[("x", datetime(2022, 12, 31, 23, 59)), ("x", datetime(2023, 1, 1))],
            *[
                ("y", datetime(2022, 12, 1)),
                ("y", datetime(2024, 1, 31)),
                ("", BASE_TIMESTAMP),
                ("z", None),
            ],
        ),
    )


# Jaccard similarity of the author sets is 3/30 for channels a and b, and 3/31 for b and c.
AUDIENCES = {"a": range(13), "b": range(10, 30), "c": range(27, 41)}
AUDIENCE_COMMENTS = table(
    "video_id comment_author", *((c, str(n)) for c in AUDIENCES for n in AUDIENCES[c])
)


def test_audience_overlap_threshold_is_inclusive(expect):
    expect(
        analytics.audience_overlap,
        [("a", "b", 3, 13, 20, 0.1)],
        wh_comments=AUDIENCE_COMMENTS,
    )


def test_audience_community_threshold_is_inclusive(expect):
    expected = [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    expect(analytics.audience_communities, expected, wh_comments=AUDIENCE_COMMENTS)


def test_channel_influence_matches_pagerank_for_single_edge(expect):
    rank_a = 1 / 2
    for _ in range(20):
        rank_a = 0.15 / 2 + 0.85 * (1 - rank_a) / 2
    expect(
        analytics.channel_influence,
        [("a", rank_a), ("b", 1 - rank_a)],
        wh_channels=table("channel_id", "a", "b"),
        wh_comments=table(
            "video_id",
            *"aab",
            comment_author="x",
            comment_published_date=BASE_TIMESTAMP,
        ),
    )


def test_heavy_commenter_threshold_includes_two_per_thousand(expect):
    authors = ["bot"] * 4 + [str(i) for i in range(1996)] + [""] * 50
    comments = table("comment_author", *authors)
    expect(analytics.approx_heavy_commenters, [("bot", 4, 2000)], wh_comments=comments)


def test_harvest_cost_is_capped_at_50_videos(expect):
    expect(
        analytics.harvest_priorities,
        [
            (1, "new", timestamp_after(days=5), None, 3, 3),
            (2, "a", timestamp_after(days=2), 150.0, 103, 106),
        ],
        lake_channels=table(
            "channel_id harvested_at channel_views",
            *[
                ("a", BASE_TIMESTAMP, 100),
                ("a", timestamp_after(days=2), 200),
                ("new", timestamp_after(days=5), 7),
            ],
        ),
        lake_videos=table("channel_id", *["a"] * 267),
    )


def test_parent_in_another_pending_batch_does_not_satisfy_foreign_key(expect):
    expect(
        loading.foreign_key_violations,
        [("playlist", 1, "b1", "p", "A"), ("comment", 2, "b1", None, "later")],
        lake_playlists=table("channel_id", "a", "A", playlist_id="p"),
        lake_videos=table("video_id batch_id", ("own", "b1"), ("later", "b2")),
        lake_comments=table(
            "video_id comment_id", ("a", "x"), ("own", "y"), ("later", None)
        ),
    )


def test_column_limits_use_code_points_for_names_and_bytes_for_text(expect):
    expect(
        loading.column_limit_violations,
        [
            *[
                ("video", 1, "video_name", 256),
                ("video", 1, "video_description", 65_536),
            ],
            *[
                ("video", 1, "view_count", 2**31),
                ("video", 1, "like_count", -(2**31) - 1),
            ],
        ],
        lake_videos=table(
            "video_name video_description view_count like_count",
            ("😀" * 255, "x" * 65_535, 2**31 - 1, -(2**31)),
            (" " * 256, "é" * 32_768, 2**31, -(2**31) - 1),
            channel_id="c" * 300,
        ),
    )


def test_reconciliation_distinguishes_null_from_empty_string(expect):
    expect(
        loading.reconcile_lake_warehouse,
        [
            ("channel", "b", "different", "channel_description,channel_name"),
            *[
                ("channel", "c", "warehouse_only", None),
                ("channel", "d", "lake_only", None),
            ],
        ],
        lake_channels=table(
            "channel_id channel_name channel_description",
            ("a", "old"),
            "a",
            ("b", "", "x"),
            "d",
        ),
        lake_comments=table("comment_id", None),
        wh_videos=[],
    )


def test_broken_links_report_reason_for_each_orphaned_row(expect):
    expect(
        loading.warehouse_broken_links,
        [
            ("playlist", "b", "b", "b1", "parent_missing"),
            ("video", "b", "b", "b1", "parent_cut_off"),
            ("comment", "c1", "b", "b1", "parent_cut_off"),
            ("comment", "c2", None, "b1", "null_link"),
        ],
        wh_channels=table("channel_id", "a", "c"),
        wh_comments=table("video_id", "a", "b", None),
    )
