"""Tests for store commits, lake datasets and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from channelhouse.model import COMMENT, ENTITIES, VIDEO, column_names
from channelhouse.sources import scratch
from channelhouse.sources.bucketed import read_bucketed, write_bucketed
from channelhouse.sources.lake import Lake
from channelhouse.sources.rewrite import compact_writes, remove_rows
from channelhouse.sources.store import ConcurrentWriteError, Store
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables
from channelhouse.sources.warehouse import Warehouse
from tests.support import collect_multiset, create_df, rows, write_tables

SCHEMA = "id bigint, batch_id string"


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    version = store.current()
    version.append_all(
        {name: create_df(spark, SCHEMA, [(1, "b1")]) for name in ("left", "right")}
    )
    assert rows(version.read("left", SCHEMA)) == [(1, "b1")]
    assert rows(store.current().read("left", SCHEMA)) == []
    version.commit(["b1"])
    assert rows(store.current().read("right", SCHEMA)) == [(1, "b1")]
    assert list(store.current().batches) == ["b1"]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    store = Store(spark, tmp_path)
    version = store.current()
    version.append("numbers", create_df(spark, SCHEMA, [(1, "b1")]))
    version.commit()
    old_df = store.current().read("numbers", SCHEMA)
    old_folders = version.folders("numbers")
    version.replace_all({"numbers": old_df.selectExpr("id + 1 AS id", "batch_id")})
    version.commit()
    assert rows(old_df) == [(1, "b1")]
    assert rows(store.current().read("numbers", SCHEMA)) == [(2, "b1")]
    assert store.unused_paths() == old_folders


def test_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    first_writer = store.current()
    second_writer = store.current()
    first_writer.commit(["b1"])
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(["b2"])
    assert list(store.current().batches) == ["b1"]


def test_arbitrary_batch_ids_round_trip_as_partition_values(spark, tmp_path):
    batches_df = create_df(
        spark, SCHEMA, list(enumerate(["", "007", "7", "2024-01-01", "a/b=c %20ü"]))
    )
    version = Store(spark, tmp_path).current()
    version.append("numbers", batches_df)
    assert collect_multiset(version.read("numbers", SCHEMA)) == collect_multiset(
        batches_df
    )


def test_lake_append_is_idempotent_and_preserves_records(spark, awkward_dir, tmp_path):
    source_tables = read_lake_tables(spark, awkward_dir)
    lake = Lake(spark, tmp_path)
    assert lake.append(source_tables.in_batches(["b1"])) == ["b1"]
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert lake.append(source_tables.in_batches(["b1", "b2"])) == ["b2"]
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}
    for entity in ENTITIES:
        assert collect_multiset(lake.tables()[entity]) == collect_multiset(
            source_tables.in_batches(["b1", "b2"])[entity]
        )
    batch_df = source_tables.in_batches(["b2"]).videos
    assert collect_multiset(lake.read(VIDEO, "b2")) == collect_multiset(
        batch_df, *column_names(VIDEO.lake_fields)
    )


def test_empty_dataset_writes_no_files_and_reads_as_empty(spark, tmp_path):
    source_tables = read_lake_tables(
        spark, write_tables(tmp_path / "in", lake_videos=[{"video_id": "v1"}])
    )
    lake = Lake(spark, tmp_path / "lake")
    lake.append(source_tables)
    assert not list((tmp_path / "lake" / "comments").rglob("*.parquet"))
    assert rows(lake.read(COMMENT)) == []
    assert lake.tables().comments.dtypes == source_tables.comments.dtypes


def test_new_warehouse_registers_four_empty_sql_views(spark, awkward_dir, tmp_path):
    tables = read_warehouse_tables(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create()
    warehouse.register_views()
    for entity in ENTITIES:
        assert spark.table(entity.table).dtypes == tables[entity].dtypes
        assert spark.table(entity.table).isEmpty()
    warehouse.restore(tables)
    warehouse.create()
    assert collect_multiset(warehouse.tables().videos) == collect_multiset(
        tables.videos
    )
    with pytest.raises(ValueError, match="not empty"):
        warehouse.restore(tables)


def test_lake_append_to_warehouse_path_raises_schema_mismatch(
    spark, awkward_dir, tmp_path
):
    Warehouse(spark, tmp_path).create()
    with pytest.raises(ValueError, match="other columns"):
        Lake(spark, tmp_path).append(read_lake_tables(spark, awkward_dir))


def make_session_stub(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        scratch.get_scratch_root(make_session_stub("yarn", "hdfs:///work/"))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_session_stub("yarn", None))


def test_remove_rows_rewrites_only_affected_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    version = store.current()
    version.append(
        "log", spark.range(0, 400, 1, 4).selectExpr("id", "'b ü/=' AS batch_id")
    )
    version.commit()
    for row_id in (7, 8, 399, 1000):
        remove_rows(version, "log", spark.range(row_id, row_id + 1))
        version.commit()
    assert collect_multiset(version.read("log", SCHEMA)) == {
        (n, "b ü/="): 1 for n in {*range(399)} - {7, 8}
    }
    assert len(version.folders("log")) == 4 and len(store.unused_paths()) == 3


def test_compaction_merges_similar_sized_writes_preserving_rows_and_columns(
    spark, tmp_path
):
    wide_schema = f"{SCHEMA}, tags array<string>"
    version = Store(spark, tmp_path).current()
    large_write = version.append(
        "log", spark.range(3 * 10**6).selectExpr("xxhash64(id) id", "'b' batch_id")
    )
    for row_id, schema in enumerate([SCHEMA, SCHEMA, wide_schema]):
        version.append("log", create_df(spark, schema, [(row_id, "007", ["tag"])]))
        version.append("nothing", create_df(spark, SCHEMA, []))
    for table in ("log", "nothing"):
        compact_writes(version, table, fanout=3)
    assert version.writes["nothing"] == [] and version.writes["log"][:-1] == [
        large_write
    ]
    compacted_df = version.read("log", wide_schema).filter("batch_id = '007'")
    assert sorted(rows(compacted_df, "id", "tags")) == [
        (0, None),
        (1, None),
        (2, ["tag"]),
    ]


def test_bucketed_side_of_join_is_not_shuffled_and_leaves_no_catalog_table(
    spark, tmp_path
):
    folder = str(tmp_path / "it's bucketed")
    write_bucketed(spark.range(1000), folder, "id", 3)
    bucketed_df = read_bucketed(spark, folder, "id bigint", "id", 3)
    joined_df = bucketed_df.hint("merge").join(
        spark.range(500).selectExpr("id * 3 AS id"), "id"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert joined_df.count() == 334 and not spark.catalog.listTables(
        pattern="bucketed*"
    )
