"""Command-line interface. Runs locally or on the cluster configured through spark-submit."""

from __future__ import annotations

import inspect
import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhaul import schemas
from tallyhaul.named_queries import QUERIES
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.plans import merges, refresh, report_stages, shipment_stage, tier_stage
from tallyhaul.plans.incremental import IncrementalExtract, MonthlySpend
from tallyhaul.plans.status import stage_status
from tallyhaul.plans.views import VIEWS, create_views
from tallyhaul.plans.warehouse import Run, RunSettings, Warehouse
from tallyhaul.session import build_session
from tallyhaul.shipping.spend import format_report
from tallyhaul.sources.csv_export import read_csv_export
from tallyhaul.sources.documents import read_documents
from tallyhaul.sources.pages import read_page_files
from tallyhaul.sources.service import HttpService, RetryPolicy
from tallyhaul.sources.tables import WAREHOUSE_PREFIX
from tallyhaul.streaming.intake import PageIngest, RejectionRateMonitor, ShipmentIngest
from tallyhaul.streaming.job import read_landing_stream
from tallyhaul.streaming.monitors import DeliveryTimes, StageMonitor
from tallyhaul.streaming.spend import SpendByTier, SpendWithTierChanges

logger = logging.getLogger(__name__)

# Job class and input schema for each streaming job that needs only a single landing folder.
_STREAMS = {
    "shipments": (ShipmentIngest, schemas.SHIPMENT_FEED),
    "pages": (PageIngest, schemas.FEED_RESPONSES),
    "rejection-rates": (RejectionRateMonitor, schemas.SHIPMENT_FEED),
    "delivery-times": (DeliveryTimes, schemas.SHIPMENT_FEED),
    "stage-monitor": (StageMonitor, schemas.STAGE_EVENTS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a data quality check fails, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhaul").setLevel(logging.INFO)
    try:
        args.action(args)
    except CheckFailed as error:
        logger.error("Stopped: %s", error)
        return 1
    return 0


def _refresh(args: Namespace) -> None:
    """Load both sources, enrich shipments with tiers and publish the spend report."""
    extracts = partial(_extract_shipments, args), partial(_extract_tiers, args)
    _output_result(args, refresh.refresh(_run(args), *extracts))


def _ingest_shipments(args: Namespace) -> None:
    """Run only the shipment extract."""
    _extract_shipments(args, _run(args))


def _ingest_tiers(args: Namespace) -> None:
    """Run only the tier extract."""
    _extract_tiers(args, _run(args))


def _enrich(args: Namespace) -> None:
    """Enrich the current shipments with customer tiers."""
    report_stages.enrich_shipments(_run(args))


def _publish(args: Namespace) -> None:
    """Publish the spend report from the enriched shipments."""
    report_stages.publish_spend(_run(args))


def _merge(args: Namespace) -> None:
    """Merge partial feeds into the current tables, then re-enrich and republish."""
    run = _run(args)
    read_shipments = partial(
        _read_parquet, args.shipment_records, schemas.SHIPMENT_FEED
    )
    read_tiers = partial(
        read_csv_export, run.spark, args.tier_export, schemas.TIER_FIELDS
    )
    readers = read_shipments if args.shipment_records else None, (
        read_tiers if args.tier_export else None
    )
    merges.merge_refresh(run, *readers, args.mend)


def _extract_new(args: Namespace) -> None:
    """Incrementally load records that arrived after the watermark into a shipment snapshot."""
    extract = IncrementalExtract(build_session(), args.state)
    source = _read_parquet(args.shipment_records, schemas.SHIPMENT_FEED)
    logger.info("%s", extract.run(source, args.arrival_date))
    _output_result(args, extract.shipments.read())


def _merge_months(args: Namespace) -> None:
    """Merge records into shipments and the report, rewriting only affected month partitions."""
    store = MonthlySpend(build_session(), args.state)
    history = _read_parquet(args.tier_history, schemas.STAGED_TIERS)
    store.merge(_read_parquet(args.shipment_records, schemas.SHIPMENT_FEED))
    if args.tiers_changed:
        store.rebuild_report(history)
    else:
        logger.info("Recomputed months: %s", sorted(store.refresh_report(history)))
    _output_result(args, format_report(store.report.read()))


def _status(args: Namespace) -> None:
    """Show a run's attempts and the currently published output for each stage."""
    _output_result(
        args, stage_status(Warehouse(build_session(), args.warehouse), args.run_id)
    )


def _list_unused(args: Namespace) -> None:
    """List the folders that a retention job may remove. Use it only while no job is running."""
    for folder in Warehouse(build_session(), args.warehouse).unused_folders(args.keep):
        print(folder)


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the warehouse tables."""
    spark = build_session()
    referenced_views = VIEWS.keys() & re.findall(r"\w+", args.statement.lower())
    create_views(Warehouse(spark, args.warehouse), referenced_views or VIEWS)
    _output_result(args, spark.sql(args.statement))


def _query(args: Namespace) -> None:
    """Run a named query on a warehouse or on a folder of Parquet tables."""
    _output_result(
        args,
        QUERIES[args.name](
            build_session(), args.data or WAREHOUSE_PREFIX + args.warehouse
        ),
    )


def _list_queries(args: Namespace) -> None:
    """List the named queries."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    sys.stdout.write(
        "".join(f"{name:28}{summary}\n" for name, summary in summaries.items())
    )


def _stream(args: Namespace) -> None:
    """Update a table by streaming Parquet files from a landing folder."""
    spark = build_session()
    job_class, schema = _STREAMS[args.job]
    job = job_class(spark, args.state)
    job.run(
        read_landing_stream(spark, args.landing, schema, args.files_per_batch),
        args.every,
    )
    _output_result(args, job.result())


def _stream_spend(args: Namespace) -> None:
    """Update the spend report by streaming shipment records from a landing folder."""
    spark = build_session()
    stream = read_landing_stream(
        spark, args.landing, schemas.SHIPMENT_FEED, args.files_per_batch
    )
    if args.tier_landing:
        job = SpendWithTierChanges(spark, args.state)
        tiers = read_landing_stream(
            spark, args.tier_landing, schemas.TIER_FEED, args.files_per_batch
        )
        stream = job.combine(stream, tiers)
    else:
        job = SpendByTier(
            spark, args.state, _read_parquet(args.tier_history, schemas.STAGED_TIERS)
        )
    job.run(stream, args.every)
    _output_result(args, job.result())


def _run(args: Namespace) -> Run:
    settings = RunSettings(
        job_name=args.job_name,
        strict=args.strict,
        halt_on_volume_drop=args.halt_on_volume_drop,
        retry=RetryPolicy(args.attempts, args.delay, args.timeout),
        waived_checks=args.waive,
    )
    run = Run(Warehouse(build_session(), args.warehouse), args.run_id, settings)
    logger.info("Run id: %s", run.id)
    return run


def _extract_shipments(args: Namespace, run: Run) -> None:
    if args.service:
        service = HttpService(args.service, args.connections, args.ends_with_empty_page)
        shipment_stage.ingest_shipment_service(run, service)
    else:
        shipment_stage.ingest_shipment_pages(
            run, partial(read_page_files, run.spark, args.pages)
        )


def _extract_tiers(args: Namespace, run: Run) -> None:
    if args.tier_export:
        tier_stage.ingest_tier_csv(run, args.tier_export)
    else:
        tier_stage.ingest_tier_files(
            run, partial(read_documents, run.spark, args.tier_files)
        )


def _read_parquet(path: str, schema: str) -> DataFrame:
    return build_session().read.schema(schema).parquet(path)


def _output_result(args: Namespace, result: DataFrame) -> None:
    if args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhaul", description="Shipping spend by customer tier, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "refresh",
        _refresh,
        _add_run_options,
        _add_shipment_options,
        _add_tier_options,
        _add_output_options,
    )
    add_command(
        "ingest-shipments", _ingest_shipments, _add_run_options, _add_shipment_options
    )
    add_command("ingest-tiers", _ingest_tiers, _add_run_options, _add_tier_options)
    add_command("enrich", _enrich, _add_run_options)
    add_command("publish", _publish, _add_run_options)

    merge_parser = add_command("merge", _merge, _add_run_options)
    merge_parser.add_argument(
        "--shipment-records", help="raw shipment records as Parquet"
    )
    merge_parser.add_argument(
        "--tier-export", help="new and corrected tier records as CSV"
    )
    merge_parser.add_argument(
        "--mend", action="store_true", help="recover the run's mendable rejections"
    )

    extract_parser = add_command(
        "extract-new", _extract_new, _add_incremental_options, _add_output_options
    )
    extract_parser.add_argument(
        "--arrival-date", metavar="COLUMN", help="partitions by the date of loaded_at"
    )
    months_parser = add_command(
        "merge-months", _merge_months, _add_incremental_options, _add_output_options
    )
    months_parser.add_argument(
        "--tier-history", required=True, help="the typed tier history as Parquet"
    )
    months_parser.add_argument(
        "--tiers-changed", action="store_true", help="recompute every month"
    )

    status_parser = add_command(
        "status", _status, _add_warehouse_option, _add_output_options
    )
    status_parser.add_argument("--run-id", required=True)
    unused_parser = add_command("unused", _list_unused, _add_warehouse_option)
    unused_parser.add_argument(
        "--keep", type=int, default=7, help="versions of each table to keep"
    )
    sql_parser = add_command("sql", _sql, _add_warehouse_option, _add_output_options)
    sql_parser.add_argument("statement", help="for example SHOW VIEWS")

    add_command("queries", _list_queries)
    query_parser = add_command("query", _query, _add_output_options)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--warehouse", help="root folder of the stored tables; it is only read"
    )
    source_group.add_argument(
        "--data", help="folder that holds <table>.parquet, or table:<database>."
    )

    stream_parser = add_command(
        "stream", _stream, _add_stream_options, _add_output_options
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    spend_parser = add_command(
        "stream-spend", _stream_spend, _add_stream_options, _add_output_options
    )
    tier_group = spend_parser.add_mutually_exclusive_group(required=True)
    tier_group.add_argument(
        "--tier-history", help="a fixed, typed tier history as Parquet"
    )
    tier_group.add_argument("--tier-landing", help="folder in which tier records land")
    return parser


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )


def _add_run_options(parser: ArgumentParser) -> None:
    _add_warehouse_option(parser)
    add, retry = parser.add_argument, RetryPolicy()
    add("--run-id", help="shared by the stages of a run; repeat it to resume the run")
    add("--job-name", default=RunSettings().job_name, help="shown in the audit tables")
    add(
        "--strict",
        action="store_true",
        help="fail on any unusable page or refused file",
    )
    add(
        "--halt-on-volume-drop",
        action="store_true",
        help="refuse half as many shipments or less",
    )
    add(
        "--waive",
        action="append",
        default=[],
        metavar="CHECK",
        help="leave out a table check",
    )
    add("--attempts", type=int, default=retry.attempts, help="tries per page")
    add(
        "--delay", type=float, default=retry.delay_seconds, help="seconds between tries"
    )
    add(
        "--timeout",
        type=float,
        default=retry.timeout_seconds,
        help="seconds allowed per try",
    )


def _add_shipment_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--pages", help="JSON files, one page each, taken in name order"
    )
    source_group.add_argument(
        "--service", metavar="URL", help="the live service; may contain {page}"
    )
    parser.add_argument(
        "--ends-with-empty-page", action="store_true", help="and not with a 404"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests made at a time"
    )


def _add_tier_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tier-files", help="CSV files, each accepted or refused on its own"
    )
    source_group.add_argument(
        "--tier-export", help="one CSV export of any size, taken whole or not"
    )


def _add_incremental_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--shipment-records", required=True, help="raw shipment records as Parquet"
    )
    parser.add_argument("--state", required=True, help="folder for the job's tables")


def _add_stream_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--landing", required=True, help="folder in which the files land")
    add("--state", required=True, help="folder for the job's checkpoint and tables")
    add(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else catch up and stop",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print otherwise; may be 0"
    )
