"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from channelhouse.analytics import queries as analytics
from channelhouse.extraction import queries as extraction
from channelhouse.extraction.requests import join_video_pages
from channelhouse.loading.keys import primary_key_violations
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.reports import queries as reports
from channelhouse.sources.lake import Lake
from channelhouse.sources.tables import (
    read_lake_tables,
    response_table,
    read_warehouse_tables,
)
from tests.support import (
    disable_partition_coalescing,
    count_shuffle_write_rows,
    settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_viewed_videos_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_viewed_videos(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "struct<video_id:string,video_name:string,view_count:bigint>" in plan


def test_year_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(reports.published_in_year(spark, sample_dir))
    assert "GreaterThanOrEqual(published_date,2022-01-01T00:00)" in plan
    assert "LessThan(published_date,2023-01-01T00:00)" in plan


def test_video_count_reads_only_join_key_column(spark, sample_dir, plan_of):
    plan = plan_of(reports.video_count_per_channel(spark, sample_dir))
    assert "ReadSchema: struct<playlist_id:string>" in plan


def test_most_commented_scans_videos_once_and_limits_groups_before_shuffle(
    spark, sample_dir, plan_of
):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        plan = plan_of(reports.most_commented_per_channel(spark, sample_dir))
    assert "1, Partial" in plan and plan.count("wh_videos.parquet") == 1


def test_small_batch_does_not_shuffle_large_warehouse_keys(spark, samples, awkward_dir):
    warehouse = read_warehouse_tables(spark, f"{samples}/sf0.1")
    violations_df = primary_key_violations(
        read_lake_tables(spark, awkward_dir), warehouse
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < count_shuffle_write_rows(spark, violations_df.collect)
            < warehouse.inventory().count() / 20
        )


def test_ordered_scan_does_not_reshuffle_for_window(spark):
    df = spark.range(0, 50_000, 1, 4).selectExpr("id % 3 AS key", "id")
    with disable_partition_coalescing(spark):
        shuffled_rows = count_shuffle_write_rows(
            spark, lambda: ordered_scan(df, ["key"], ["id"]).toArrow()
        )
    assert 50_000 <= shuffled_rows < 50_100


def test_join_video_pages_shuffles_once_and_handles_skewed_key(
    spark, sample_dir, plan_of
):
    responses_df = response_table(spark, sample_dir)
    calls_df = responses_df.filter("endpoint = 'videos' AND page_no = 0")
    listings_df = calls_df.selectExpr("batch_id", "request_key AS video_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            plan_of(join_video_pages(listings_df, responses_df, 10)).count(
                "hashpartitioning"
            )
            == 3
        )
    batch_id, video_id = map(F.lit, listings_df.first())
    listings_df = listings_df.union(
        spark.range(0, 5000, 1, 4).select(batch_id, video_id)
    )
    joined_df = join_video_pages(listings_df, responses_df, 10)
    assert "looked_up_video_id" in plan_of(joined_df)
    assert joined_df.filter("video IS NOT NULL").count() == listings_df.count()


def test_response_body_is_parsed_once_when_filtered(spark, sample_dir, plan_of):
    plan = plan_of(extraction.extract_videos(spark, sample_dir).filter("NOT rejected"))
    assert plan.count("from_json(") == 1
    assert "EqualTo(endpoint,videos)" in plan and "Python" not in plan


def test_latest_record_is_selected_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        analytics.tag_performance(spark, sample_dir)
    )


def test_reading_one_lake_batch_prunes_other_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    lake = Lake(spark, tmp_path)
    lake.append(read_lake_tables(spark, awkward_dir).in_batches(["b1", "b2"]))
    plan = plan_of(lake.tables().in_batches(["b2"]).videos)
    assert re.search(r"PartitionFilters: \[.*batch_id.*b2", plan)


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, plan_of):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    max_ids_df = facts_df.groupBy("key").agg(F.max("id").alias("highest"))
    with settings(spark, large_scale_conf):
        gaps_df = (
            lookup(facts_df, max_ids_df, ["key"])
            .groupBy("key")
            .agg(F.sum(F.expr("highest - id")))
        )
        gaps_df.collect()
        assert "skew=true" in plan_of(gaps_df)
