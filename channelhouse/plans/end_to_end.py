"""Harvest, load and publish in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelhouse.plans.harvest import harvest
from channelhouse.plans.load import load
from channelhouse.plans.publish import publish_reports
from channelhouse.reports.standard import most_liked_videos
from channelhouse.sources.lake import Lake
from channelhouse.sources.store import Store
from channelhouse.sources.warehouse import Warehouse


def run_all(
    requests: DataFrame,
    responses: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    report_store: Store | None = None,
) -> DataFrame:
    """Load all valid records from the responses into the warehouse and report on the result.

    Invalid records are quarantined and existing ids are skipped, so an unattended run can complete.
    The lake and the warehouse each track their processed batches, so an interrupted run resumes at
    the first unfinished step. Returns each channel's most liked videos, and publishes all ten
    reports if ``report_store`` is given.
    """
    harvest(requests, responses, lake, on_error="quarantine")
    load(lake.tables(), warehouse, on_conflict="skip")
    if report_store is not None:
        publish_reports(warehouse.tables(), report_store)
    return most_liked_videos(warehouse.tables())
