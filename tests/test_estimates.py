"""Compare sketch-based estimates with exact results on the largest sample and edge-case data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from channelhouse.analytics import estimates, queries
from channelhouse.analytics.sql import CHANNEL_COMMENTS, VIDEO_TAGS
from tests.support import rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{samples}/{request.param}"


def assert_close_counts(result_df, exact_rows):
    """Assert that totals match exactly and estimated distinct counts are within tolerance.

    At least 99% of estimates must be within max(5%, 2), and all within max(15%, 3).
    """
    pairs = list(zip(sorted(rows(result_df)), sorted(exact_rows), strict=True))
    assert all(actual[:2] == expected[:2] for actual, expected in pairs)
    errors = [(abs(actual[2] - expected[2]), expected[2]) for actual, expected in pairs]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.99 * len(errors)


def test_channel_audience(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""WITH {CHANNEL_COMMENTS}
        SELECT channel_id, count(*), count(DISTINCT comment_author)
        FROM channel_comments WHERE comment_author <> '' GROUP BY ALL""",
    )
    assert_close_counts(queries.approx_channel_audience(spark, data_dir), exact_rows)


def test_rolling_audience(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """WITH signed AS (SELECT comment_published_date::DATE AS posted, comment_author
                           FROM wh_comments WHERE comment_author <> '')
        SELECT until, count(*), count(DISTINCT comment_author)
        FROM (SELECT DISTINCT posted AS until FROM signed)
        JOIN signed ON posted BETWEEN until - 27 AND until GROUP BY ALL""",
    )
    assert_close_counts(queries.approx_rolling_audience(spark, data_dir), exact_rows)


def assert_close_percentiles(result_rows, sorted_values):
    assert len(result_rows) == 3 * len(sorted_values)
    for year, metric, percentile, count, estimate in result_rows:
        values = sorted_values[year, metric]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_video_percentiles(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT year(published_date), metric, list(amount ORDER BY amount)
        FROM (UNPIVOT wh_videos ON view_count, like_count, comment_count, duration_secs
              INTO NAME metric VALUE amount)
        WHERE published_date IS NOT NULL GROUP BY ALL""",
    )
    result_rows = rows(queries.approx_video_percentiles(spark, data_dir))
    assert_close_percentiles(
        result_rows, {(year, metric): values for year, metric, values in exact_rows}
    )


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    values = range(2**60, 2**60 + 1_000_000)
    videos_df = spark.range(values.start, values.stop).selectExpr(
        "TIMESTAMP_NTZ '2022-01-01' AS published_date",
        *(f"id AS {metric}" for metric in estimates.VIDEO_METRICS),
    )
    sorted_values = {(2022, metric): values for metric in estimates.VIDEO_METRICS}
    assert_close_percentiles(
        rows(estimates.video_percentiles(videos_df)), sorted_values
    )


def test_related_videos_are_correct_and_complete(spark, data_dir):
    _, exact_pairs = run_sql(
        data_dir,
        f"""WITH {VIDEO_TAGS},
        sized AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS size FROM video_tags)
        SELECT a.video_id, b.video_id, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.tag = b.tag AND a.video_id <> b.video_id
        GROUP BY a.video_id, b.video_id, a.size, b.size HAVING similarity >= 0.5""",
    )
    actual_pairs = rows(queries.approx_related_videos(spark, data_dir))
    exact_counts = Counter(video_id for video_id, _, _ in exact_pairs)
    assert len(set(actual_pairs)) == len(actual_pairs) and set(actual_pairs) <= set(
        exact_pairs
    )
    assert Counter(video_id for video_id, _, _ in actual_pairs) == {
        v: min(n, 5) for v, n in exact_counts.items()
    }
