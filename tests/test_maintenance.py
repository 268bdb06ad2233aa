"""Tests for refresh, history and compaction: idempotency, late-arriving data and interruptions."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from channelhouse.model import CHANNEL, VIDEO
from channelhouse.plans import compact, history, refresh
from channelhouse.sources.store import Store, Version
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables
from channelhouse.sources.warehouse import Warehouse
from tests.support import collect_multiset, rows, stopping, write_tables


def march_timestamp(day):
    return datetime(2024, 3, day)


@pytest.fixture
def sightings(spark, tmp_path):
    """Channel snapshots with the same name on days 1 and 9, and a late-arriving rename on day 5."""
    records = [
        {
            "batch_id": batch_id,
            "channel_id": "a",
            "channel_name": name,
            "harvested_at": march_timestamp(day),
        }
        for batch_id, name, day in [
            ("b1", "usual", 1),
            ("b1", "usual", 9),
            ("b2", "brief", 5),
        ]
    ]
    return read_lake_tables(spark, write_tables(tmp_path / "in", lake_channels=records))


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    lake = read_lake_tables(spark, awkward_dir)
    tables = read_warehouse_tables(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.restore(tables, [VIDEO])
    with stopping(Version, "commit"):
        refresh.upsert(lake, warehouse, VIDEO)
    assert collect_multiset(warehouse.tables().videos) == collect_multiset(
        tables.videos
    )
    refresh.upsert(lake, warehouse, VIDEO)
    first_outcomes = collect_multiset(refresh.read_refresh_outcomes(warehouse, VIDEO))
    refresh.upsert(lake, warehouse, VIDEO)
    assert (
        collect_multiset(refresh.read_refresh_outcomes(warehouse, VIDEO))
        == first_outcomes
    )


def test_late_arriving_record_does_not_overwrite_newer_row(spark, sightings, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for batch_id in ("b1", "b2"):
        refresh.upsert(sightings.in_batches([batch_id]), warehouse, CHANNEL)
    outcomes = refresh.read_refresh_outcomes(warehouse, CHANNEL)
    assert rows(outcomes, "channel_name", "outcome") == [("usual", "inserted")]


def test_late_arriving_record_splits_existing_scd2_version(spark, sightings, tmp_path):
    store = Store(spark, tmp_path / "out")
    columns = ["channel_name", "valid_from", "valid_to"]
    assert history.merge_history(sightings.channels, store, ["b1"]) == ["b1"]
    assert rows(history.read_history(store), *columns) == [
        ("usual", march_timestamp(1), None)
    ]
    assert history.merge_history(sightings.channels, store) == ["b2"]
    assert history.merge_history(sightings.channels, store, ["b2"]) == []
    assert sorted(rows(history.read_history(store), "version_no", *columns)) == [
        (1, "usual", march_timestamp(1), march_timestamp(5)),
        (2, "brief", march_timestamp(5), march_timestamp(9)),
        (3, "usual", march_timestamp(9), None),
    ]


def test_history_includes_record_added_to_already_merged_batch(
    spark, sightings, tmp_path
):
    store = Store(spark, tmp_path / "out")
    history.merge_history(sightings.channels.filter("record_id > 0"), store)
    assert history.merge_history(sightings.channels, store) == ["b1"]
    assert collect_multiset(history.read_history(store)) == collect_multiset(
        history.build_channel_versions(sightings.channels)
    )


def test_compaction_accounts_for_every_record(spark, awkward_dir, tmp_path):
    records = read_lake_tables(spark, awkward_dir).comments
    store = Store(spark, tmp_path)
    compact.compact_comments(records, store)
    compact.compact_comments(records, store)
    null_id_df = compact.read_null_id_comments(store)
    assert collect_multiset(null_id_df) == collect_multiset(
        records.filter("comment_id IS NULL")
    )
    compacted_count = sum(
        count for (count,) in rows(compact.read_compacted(store), "record_count")
    )
    assert compacted_count + null_id_df.count() == records.count()
