"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from channelhouse.analytics import sql as analytics_sql
from channelhouse.cli import named_queries
from channelhouse.extraction import sql as extraction_sql
from channelhouse.loading import sql as loading_sql
from channelhouse.plans import sql as job_sql
from channelhouse.reports import sql as report_sql
from channelhouse.streaming import sql as streaming_sql
from tests.support import assert_same_rows, rows, run_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (
        report_sql,
        extraction_sql,
        loading_sql,
        job_sql,
        analytics_sql,
        streaming_sql,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
ORDERED_QUERIES = {
    "top_viewed_videos",
    "comments_per_video",
    "most_liked_per_channel",
    "likes_dislikes_per_video",
    "channels_ranked_by_videos",
    "top_viewed_videos_with_channel",
    "responses_to_report",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a mapping from each selected test case to a future of its columns and rows.

    Small Spark jobs spend most of their time waiting, so the queries run concurrently.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, rows(result_df)

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_query), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_its_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_sql(data_dir, SQL_STATEMENTS[name])
    actual_columns, actual_rows = results[name, data_dir].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows, ordered=name in ORDERED_QUERIES)
    assert (
        expected_rows or tables == "empty_dir"
    ), "these tables give the query nothing to find"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert rows(QUERIES[name](spark, empty_dir)) == []
