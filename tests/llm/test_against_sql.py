"""Compare the exact (non-approximate) queries with their reference SQL in DuckDB."""

import duckdb
import pytest

from channelhouse.llm import queries, sql
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.decontamination, sql.DECONTAMINATION_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.line_dedup, sql.LINE_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(rows(result_df), expected.fetchall())
