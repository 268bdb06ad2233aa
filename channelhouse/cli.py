"""Harvest, load and analyse video-channel data."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.analytics import queries as analytics_queries
from channelhouse.extraction import queries as extraction_queries
from channelhouse.extraction.calls import apply_retries
from channelhouse.extraction.diagnostics import find_calls_to_retry
from channelhouse.extraction.endpoints import MAX_COMMENTS, MAX_VIDEOS
from channelhouse.learning import queries as learning_queries
from channelhouse.loading import queries as loading_queries
from channelhouse.model import (
    COMMENT,
    REQUEST_KEY,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    VIDEO,
)
from channelhouse.plans import queries as job_queries
from channelhouse.plans.compact import compact_comments, read_compacted
from channelhouse.plans.end_to_end import run_all
from channelhouse.plans.harvest import ERROR_MODES, HarvestError, harvest
from channelhouse.plans.history import merge_history, read_history
from channelhouse.plans.load import (
    CONFLICT_MODES,
    KeyViolationError,
    load,
    load_selected_channels,
    load_tally,
)
from channelhouse.plans.publish import publish_reports
from channelhouse.plans.purge import purge, purge_log
from channelhouse.plans.refresh import refresh
from channelhouse.reports import queries as report_queries
from channelhouse.reports.menu import REPORTS, get_report_by_number
from channelhouse.reports.standard import CI_AI_COLLATION
from channelhouse.session import build_session
from channelhouse.sources.lake import Lake
from channelhouse.sources.landing import read_landed
from channelhouse.sources.store import Store
from channelhouse.sources.tables import (
    read_lake_tables,
    read_requests,
    response_table,
    read_retries,
    read_warehouse_tables,
)
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming import queries as streaming_queries
from channelhouse.streaming.bursts import read_bursts, start_bursts
from channelhouse.streaming.call_health import CALL_HEALTH, start_call_health
from channelhouse.streaming.channel_totals import CHANNEL_TOTALS, start_channel_totals
from channelhouse.streaming.comment_load import start_comment_load
from channelhouse.streaming.daily_comments import DAILY_COMMENTS, start_daily_comments
from channelhouse.streaming.extraction import (
    start_comment_extraction,
    start_video_extraction,
)
from channelhouse.streaming.harvest import start_harvest, waiting_comments
from channelhouse.streaming.keyed_table import KeyedTable
from channelhouse.streaming.runner import read_file_stream

AnyStore = TypeVar("AnyStore", bound=Store)

QUERY_MODULES = (
    report_queries,
    extraction_queries,
    loading_queries,
    job_queries,
    analytics_queries,
    streaming_queries,
    learning_queries,
)

# Each streaming job with the schema of its input and the kind of store that it writes to.
STREAMS = {
    "video_extraction": (start_video_extraction, RESPONSE_SCHEMA, Lake),
    "comment_extraction": (start_comment_extraction, RESPONSE_SCHEMA, Lake),
    "call_health": (start_call_health, RESPONSE_SCHEMA, Store),
    "comment_load": (start_comment_load, COMMENT.lake_schema, Warehouse),
    "channel_totals": (start_channel_totals, VIDEO.lake_schema, Store),
    "daily_comments": (start_daily_comments, COMMENT.warehouse_schema, Store),
    "discussion_bursts": (start_bursts, COMMENT.warehouse_schema, Store),
}


def _make_table_reader(table: KeyedTable) -> Callable[[Store], DataFrame]:
    return lambda store: table.read(store.current())


# What the jobs write besides the four tables: the kind of store and how to read it from there.
OUTPUTS = {
    "harvest_quarantine": (Lake, Lake.quarantine),
    "request_log": (Lake, Lake.request_log),
    "load_quarantine": (Warehouse, Warehouse.quarantine),
    "load_tally": (Warehouse, load_tally),
    "unknown_channels": (Warehouse, Warehouse.unknown_channels),
    "waiting_comments": (Warehouse, waiting_comments),
    "purge_log": (Store, purge_log),
    "violations": (Warehouse, Warehouse.violations),
    "batch_log": (Warehouse, Warehouse.batch_log),
    "channel_log": (Warehouse, Warehouse.channel_log),
    "channel_history": (Store, read_history),
    "compacted_comments": (Store, read_compacted),
    "call_health": (Store, _make_table_reader(CALL_HEALTH)),
    "channel_totals": (Store, _make_table_reader(CHANNEL_TOTALS)),
    "daily_comments": (Store, _make_table_reader(DAILY_COMMENTS)),
    "discussion_bursts": (Store, read_bursts),
}

NAME_COLLATIONS = {"exact": None, "folded": CI_AI_COLLATION}

FOLDER_HELP = {
    "data": "data folder with one <table>.parquet per table",
    "lake": "lake folder",
    "warehouse": "warehouse folder",
    "input": "folder in which files land",
    "out": "folder to write to",
    "store": "a lake, a warehouse or the output folder of another job",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of ``(spark, data_dir)`` that the query modules define."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _require_existing_store(store: AnyStore) -> AnyStore:
    if not store.exists():
        raise SystemExit(f"nothing has been stored in {store.root}")
    return store


def _read_raw_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.channels:
        batch_id, *channel_ids = options.channels
        requests = spark.range(1).select(F.lit(batch_id), F.explode(F.lit(channel_ids)))
        requests = requests.toDF(*REQUEST_KEY)
    else:
        requests = read_requests(spark, options.data)
    if options.landing:
        return requests, read_landed(spark, options.landing)
    return requests, response_table(spark, options.data)


def _get_selected_channels(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if options.channel_table:
        return spark.read.parquet(options.channel_table).select("channel_id")
    if options.channel_ids:
        return spark.range(1).select(
            F.explode(F.lit(options.channel_ids)).alias("channel_id")
        )
    return None


def _harvest(spark: SparkSession, options: Namespace) -> None:
    """Turn landed responses into lake records, or complete stored batches."""
    requests, responses = _read_raw_inputs(spark, options)
    retries = read_retries(spark, options.data) if options.retries else None
    batches = harvest(
        requests,
        responses,
        Lake(spark, options.lake),
        options.batches,
        retries=retries,
        on_error=options.on_error,
        max_videos=options.max_videos,
        max_comments=options.max_comments,
    )
    print("harvested:", ", ".join(batches) or "nothing new")
    if options.retries:
        print("calls that still fail:")
        requests = requests.filter(F.col("batch_id").isin(options.batches or batches))
        _write_or_show(
            find_calls_to_retry(
                requests, apply_retries(responses, retries), options.max_videos
            ),
            options,
        )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load waiting lake records into the warehouse."""
    lake = _require_existing_store(Lake(spark, options.lake))
    warehouse = Warehouse(spark, options.warehouse)
    if (chosen := _get_selected_channels(spark, options)) is not None:
        load_selected_channels(lake.tables(), warehouse, chosen, options.batches)
        return
    batches = load(
        lake.tables(),
        warehouse,
        options.batches,
        on_conflict=options.on_conflict,
        on_table_written=lambda entity: print("wrote", entity.table),
    )
    print("loaded:", ", ".join(batches) or "nothing new")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show or publish the standard reports."""
    tables = _require_existing_store(Warehouse(spark, options.warehouse)).tables()
    reports = [get_report_by_number(number) for number in options.numbers]
    if options.out:
        store = Store(spark, options.out)
        publish_reports(tables, store, options.numbers, NAME_COLLATIONS[options.names])
        for report in reports:
            print(*store.current().folders(report.name))
        return
    for report in reports:
        print(f"{report.number}. {inspect.getdoc(report.compute)}")
        report.labelled(tables, NAME_COLLATIONS[options.names]).show(
            options.rows, truncate=60
        )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Harvest, load and report in one go."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    reports = Store(spark, options.out) if options.out else None
    run_all(*_read_raw_inputs(spark, options), lake, warehouse, reports).show(
        options.rows, 60
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """After a load, update channels and videos to their newest lake records."""
    lake = _require_existing_store(Lake(spark, options.lake)).tables()
    refresh(
        lake,
        _require_existing_store(Warehouse(spark, options.warehouse)),
        options.batches,
    )


def _purge(spark: SparkSession, options: Namespace) -> None:
    """Erase the private channels, or the given ones, from the warehouse and the lake."""
    stores = _require_existing_store(
        Lake(spark, options.lake)
    ), _require_existing_store(Warehouse(spark, options.warehouse))
    purge(*stores, _get_selected_channels(spark, options))
    print("to finish the erasure, remove these paths while no job is running:")
    for store in stores:
        print(*store.unused_paths(), sep="\n")


def _history(spark: SparkSession, options: Namespace) -> None:
    """Merge new lake batches into the channel history."""
    records = _require_existing_store(Lake(spark, options.lake)).tables().channels
    batches = merge_history(records, Store(spark, options.out), options.batches)
    print("merged:", ", ".join(batches) or "nothing new")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write the lake's comments with one row per comment."""
    records = _require_existing_store(Lake(spark, options.lake)).tables().comments
    compact_comments(records, Store(spark, options.out))


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Copy a data folder's lake_* and wh_* tables into a new lake and warehouse."""
    Lake(spark, options.lake).append(read_lake_tables(spark, options.data))
    Warehouse(spark, options.warehouse).restore(
        read_warehouse_tables(spark, options.data)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, analysis or model by name, and show or save its result."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show or save a quarantine, a log, or a table that a job keeps."""
    kind, read = OUTPUTS[options.name]
    _write_or_show(read(_require_existing_store(kind(spark, options.store))), options)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=60)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    start, schema, kind = STREAMS[options.name]
    inputs = [
        read_file_stream(spark, options.input, schema, options.files, options.format)
    ]
    if start is start_daily_comments:
        if not options.warehouse:
            raise SystemExit(
                "daily_comments needs --warehouse to find each comment's channel"
            )
        inputs.append(
            _require_existing_store(Warehouse(spark, options.warehouse)).tables
        )
    start(*inputs, kind(spark, options.store), every=options.every).awaitTermination()


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Harvest and load continuously, as files land in channel_requests/ and responses/."""
    requests, responses = (
        read_file_stream(
            spark, f"{options.input}/{table}", schema, options.files, options.format
        )
        for table, schema in [
            ("channel_requests", REQUEST_SCHEMA),
            ("responses", RESPONSE_SCHEMA),
        ]
    )
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    start_harvest(
        requests, responses, lake, warehouse, options.every
    ).awaitTermination()


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the replaced and unfinished folders and files, which no reader needs."""
    for path in _require_existing_store(Store(spark, options.store)).unused_paths():
        print(path)


def build_parser() -> ArgumentParser:
    """The command line: one sub-command per job."""
    parser = ArgumentParser(prog="channelhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        return added

    harvesting = command(_harvest, "data", "lake")
    harvesting.add_argument("--on-error", choices=ERROR_MODES, default="raise")
    harvesting.add_argument(
        "--max-videos", type=int, default=MAX_VIDEOS, help="per channel"
    )
    harvesting.add_argument(
        "--max-comments", type=int, default=MAX_COMMENTS, help="per video"
    )
    harvesting.add_argument(
        "--retries",
        action="store_true",
        help="also use retry_responses; list what still fails",
    )

    loading = command(_load, "lake", "warehouse")
    loading.add_argument("--on-conflict", choices=CONFLICT_MODES, default="error")

    numbers = [report.number for report in REPORTS]
    reporting = command(_report, "warehouse")
    reporting.add_argument(
        "--numbers", type=int, nargs="+", choices=numbers, default=numbers
    )
    reporting.add_argument(
        "--names",
        choices=NAME_COLLATIONS,
        default="exact",
        help="folded ignores case and accents",
    )

    running = command(_run, "data", "lake", "warehouse")
    refreshing = command(_refresh, "lake", "warehouse")
    purging = command(_purge, "lake", "warehouse")
    merging = command(_history, "lake", "out")
    command(_compact, "lake", "out")
    command(_adopt, "data", "lake", "warehouse")

    queries = named_queries()
    querying = command(_query, "data")
    querying.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the names below"
    )
    querying.formatter_class = RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name:32}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )

    streaming = command(_stream, "input", "store")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("--warehouse", help="warehouse folder, for daily_comments")
    following = command(_follow, "input", "lake", "warehouse")

    showing = command(_show, "store")
    showing.add_argument("name", choices=OUTPUTS)
    command(_unused, "store")

    for added in (harvesting, running):
        added.add_argument(
            "--landing", help="read responses from this folder of JSON files"
        )
        added.add_argument(
            "--channels",
            nargs="+",
            metavar=("BATCH", "CHANNEL_ID"),
            help="a batch id and the channels to harvest as that batch, in place of the requests",
        )
    for added in (loading, purging):
        chosen = added.add_mutually_exclusive_group()
        chosen.add_argument(
            "--channel-ids", nargs="+", help="only these channels, each as a whole"
        )
        chosen.add_argument(
            "--channel-table", help="the same, from a Parquet table's channel_id"
        )
    for added in (streaming, following):
        added.add_argument("--format", choices=["parquet", "json"], default="parquet")
        added.add_argument(
            "--files", type=int, default=1000, help="most files per increment"
        )
        added.add_argument(
            "--every", help="keep polling at this interval, such as '5 minutes'"
        )
    for added in (harvesting, loading, refreshing, merging):
        added.add_argument("--batches", nargs="+", help="batch ids; all by default")
    for added in (harvesting, reporting, running, querying, showing):
        added.add_argument("--out", help=FOLDER_HELP["out"])
        added.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A refused harvest or load ends with its reason and a non-zero status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelhouse").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.set)
    spark = SparkSession.getActiveSession() or build_session(options.master, settings)
    try:
        options.job(spark, options)
    except (HarvestError, KeyViolationError) as refusal:
        raise SystemExit(str(refusal)) from refusal
