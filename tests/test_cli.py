"""End-to-end CLI tests, from landing files to published reports."""

import pytest

from channelhouse.cli import main
from channelhouse.sources.lake import Lake
from channelhouse.sources.landing import land_responses
from channelhouse.sources.tables import response_table
from channelhouse.streaming.sql import STREAM_CALL_HEALTH_SQL
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(spark, awkward_dir, tmp_path):
    land_responses(response_table(spark, awkward_dir), str(tmp_path / "landing"))
    return tmp_path / "landing"


def test_harvest_load_and_report(spark, run, awkward_dir, landing, tmp_path):
    lake_arg = f"--lake {tmp_path}/lake"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    harvest_command = (
        f"harvest --data {awkward_dir} --landing {landing} {lake_arg} --batches b2 b4"
    )
    assert "harvested: b2, b4" in run(
        f"{harvest_command} --on-error quarantine --max-videos 5"
    )
    assert "still fail" in run(
        f"{harvest_command} --on-error quarantine --max-videos 5 --retries"
    )
    assert " call: " in run(
        f"show harvest_quarantine --store {tmp_path}/lake --rows 1000"
    )
    with pytest.raises(SystemExit, match="break keys"):
        run(f"load {lake_arg} {warehouse_arg}")
    assert "loaded: b2, b4" in run(
        f"load {lake_arg} {warehouse_arg} --on-conflict skip"
    )
    assert "Highest Likes" in run(
        f"report {warehouse_arg} --numbers 5 7 --names folded"
    )
    report_dir = run(
        f"report {warehouse_arg} --numbers 7 --out {tmp_path}/reports"
    ).strip()
    run(f"query views_per_channel --data {tmp_path} --out {tmp_path}/views")
    published_rows = rows(spark.read.parquet(report_dir))
    assert published_rows
    assert_same_rows(published_rows, rows(spark.read.parquet(f"{tmp_path}/views")))


def test_adopt_and_maintenance_commands(run, awkward_dir, tmp_path):
    lake_arg = f"--lake {tmp_path}/lake"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(f"adopt --data {awkward_dir} {lake_arg} {warehouse_arg}")
    run(f"refresh {lake_arg} {warehouse_arg} --batches b1 b2")
    run(f"compact {lake_arg} --out {tmp_path}/compacted")
    assert "merged: b1" in run(
        f"history {lake_arg} --out {tmp_path}/history --batches b1"
    )
    unused_dirs = run(f"unused --store {tmp_path}/warehouse").split()
    assert [path.split("/")[-2] for path in unused_dirs] == ["channels", "videos"]


def test_load_selected_channels_and_purge(run, awkward_dir, tmp_path):
    store_args = f"--lake {tmp_path}/lake --warehouse {tmp_path}/warehouse"
    run(f"adopt --data {awkward_dir} {store_args}")
    run(f"load {store_args} --channel-ids ch20 nobody")
    assert "nobody" in run(f"show unknown_channels --store {tmp_path}/warehouse")
    assert f"{tmp_path}/warehouse/channels/" in run(
        f"purge {store_args} --channel-ids ch1"
    )
    assert "ch1" in run(f"show purge_log --store {tmp_path}/warehouse --rows 1000")


def test_stream_from_landed_json(spark, run, awkward_dir, landing, tmp_path):
    run(
        f"stream call_health --input {landing} --format json --files 8 --store {tmp_path}/health"
    )
    _, expected = run_sql(awkward_dir, STREAM_CALL_HEALTH_SQL)
    run(f"show call_health --store {tmp_path}/health --out {tmp_path}/export")
    assert_same_rows(rows(spark.read.parquet(f"{tmp_path}/export")), expected)


def test_invalid_arguments_exit_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been stored"):
        run(f"load --lake {tmp_path}/typo --warehouse {tmp_path}/warehouse")
    with pytest.raises(SystemExit):
        run(f"report --warehouse {tmp_path} --numbers 11")


def test_run_for_selected_channels(spark, run, awkward_dir, tmp_path):
    store_args = f"--lake {tmp_path}/lake --warehouse {tmp_path}/warehouse"
    assert "like_count" in run(
        f"run --data {awkward_dir} {store_args} --channels b2 ch1 ch2"
    )
    requests = rows(
        Lake(spark, tmp_path / "lake").request_log(), "batch_id", "channel_id"
    )
    assert sorted(requests) == [("b2", "ch1"), ("b2", "ch2")]
