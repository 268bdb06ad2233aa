"""Publish: write each standard report to its own directory, with display labels as column names."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import Tables, union_all
from channelhouse.reports.menu import REPORTS, Report, get_report_by_number
from channelhouse.sources.store import Store, Version


def publish_reports(
    warehouse: Tables,
    store: Store,
    report_numbers: Collection[int] | None = None,
    name_collation: str | None = None,
) -> None:
    """Write the reports with the given menu numbers (default: all ten), replacing previous output.

    Channel names are compared exactly unless ``name_collation`` is given. The reports are committed
    atomically, so readers keep seeing the previous versions if the run fails.
    """
    reports = (
        REPORTS
        if report_numbers is None
        else [get_report_by_number(n) for n in report_numbers]
    )
    version = store.current()
    version.replace_all(
        {r.name: r.labelled(warehouse, name_collation) for r in reports}
    )
    version.commit()


def read_report(store: Store, report_number: int) -> DataFrame:
    """Read a published report, preserving the written row order if the report is ordered."""
    report = get_report_by_number(report_number)
    df = _read_report_version(store.current(), report)
    if not report.ordered:
        return df
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return df.orderBy(part_number, "_metadata.file_name", "_metadata.row_index")


def list_published_reports(store: Store) -> DataFrame:
    """Return each published report's number, name, labels and row count, read from its files."""
    version = store.current()

    def summarize(report: Report) -> DataFrame:
        df = _read_report_version(version, report)
        return df.select(
            F.lit(report.number).alias("report_no"),
            F.lit(report.name).alias("report_name"),
            F.lit("|".join(df.columns)).alias("labels"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        summarize(report) for report in REPORTS if report.name in version.writes
    )


def _read_report_version(version: Version, report: Report) -> DataFrame:
    if report.name not in version.writes:
        raise LookupError(
            f"report {report.number} has not been published to {version.store.root}"
        )
    return version.store.spark.read.parquet(*version.folders(report.name))
