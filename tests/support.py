"""Helpers for building test tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from channelhouse.model import (
    ENTITIES,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    RETRY_SCHEMA,
    column_names,
)

SCHEMAS = {
    "channel_requests": REQUEST_SCHEMA,
    "responses": RESPONSE_SCHEMA,
    "retry_responses": RETRY_SCHEMA,
    **{f"lake_{entity.table}": entity.lake_schema for entity in ENTITIES},
    **{f"wh_{entity.table}": entity.warehouse_schema for entity in ENTITIES},
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
BASE_TIMESTAMP = datetime(2024, 3, 4, 12)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    names = column_names(schema)
    types = [ARROW_TYPES[field.split()[1]] for field in schema.split(", ")]
    rows = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(rows, pa.schema(zip(names, types)))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def with_defaults(rows):
    """Add default values for the metadata columns that a test doesn't set."""
    defaults = {
        "batch_id": "b1",
        "harvested_at": BASE_TIMESTAMP,
        "fetched_at": BASE_TIMESTAMP,
        "page_no": 0,
    }
    return [{"record_id": index, **defaults, **row} for index, row in enumerate(rows)]


def write_tables(data_dir, **tables):
    """Write every table as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(schema, with_defaults(tables.get(name, [])))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def rows(df, *columns):
    """Collect a DataFrame, or the given columns, as a list of tuples in row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame into a Counter for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows(df, *columns)
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, comparing floats within a tolerance and other values exactly."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration inside a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_shuffle_write_rows(spark, action):
    """Run ``action`` and return the total shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _get_executed_stages(spark, action)
    )


def count_input_rows(spark, action):
    """Run ``action`` and return the total input records read by its stages."""
    return sum(stage.inputRecords() for stage in _get_executed_stages(spark, action))


def _get_executed_stages(spark, action):
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so that small test data is partitioned like large data."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@contextmanager
def stopping(owner, function):
    """Patch a function to raise InterruptedError and assert that the ``with`` block raises it."""
    with patch.object(owner, function, side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


# Builders for synthetic API responses.


def make_api_call(endpoint, key, *items, token=None, **columns):
    body = {"items": list(items), **({} if token is None else {"nextPageToken": token})}
    return {
        "endpoint": endpoint,
        "request_key": key,
        "body": json.dumps(body),
        **columns,
    }


def make_error_body(reason):
    return json.dumps(
        {"error": {"code": 403, "errors": [{"reason": reason}, {"reason": "other"}]}}
    )


def make_channel_item(title, **statistics):
    return {
        "snippet": {"title": title, "description": "about"},
        "statistics": statistics,
    }


def make_playlist_item(playlist_id, title="uploads"):
    return {"id": playlist_id, "snippet": {"title": title}}


def make_search_page(channel_id, video_ids, **options):
    return make_api_call(
        "search", channel_id, *({"id": {"videoId": v}} for v in video_ids), **options
    )


def make_video_item(
    title, published="2022-01-01T00:00:00Z", duration="PT1M", tags=None, **statistics
):
    return {
        "snippet": {
            "title": title,
            "description": "not the localized one",
            "localized": {"description": "about"},
            "publishedAt": published,
            "thumbnails": {
                "default": {"url": "https://example.invalid/v.jpg", "width": 120}
            },
            "tags": tags,
        },
        "contentDetails": {"duration": duration, "caption": "false"},
        "statistics": statistics,
    }


def make_thread_item(
    comment_id, text="hello", author="@someone", published="2022-01-02T08:30:00Z"
):
    comment = {
        "textDisplay": text,
        "authorDisplayName": author,
        "publishedAt": published,
    }
    return {
        "id": comment_id,
        "snippet": {"videoId": "x", "topLevelComment": {"snippet": comment}},
    }
