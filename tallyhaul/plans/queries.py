"""Query wrappers that run the warehouse jobs on the tables in a data directory.

Each query writes to its own temporary warehouse and returns the result read back from it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhaul.functions.totals import sum_money
from tallyhaul.operators.checks import CheckFailed
from tallyhaul.plans import merges, refresh, report_stages
from tallyhaul.plans.incremental import MonthlySpend
from tallyhaul.plans.lineage import build_spend_lineage
from tallyhaul.plans.report_versions import publish_version, diff_report_versions
from tallyhaul.plans.shipment_stage import ingest_shipment_pages
from tallyhaul.plans.tier_stage import ingest_tier_files, with_end_dates
from tallyhaul.plans.warehouse import Run, RunSettings, Warehouse
from tallyhaul.schemas import ROW_COUNT_FIELDS, SHIPMENT_FIELDS, TIER_FIELDS
from tallyhaul.shipping.shipments import clean_shipments
from tallyhaul.shipping.spend import enrich, format_report
from tallyhaul.sources.tables import (
    is_catalog,
    read_staged,
    read_table,
    read_tables,
    table_path,
)
from tallyhaul.storage.scratch import create_temp_folder
from tallyhaul.storage.snapshot import Snapshot

logger = logging.getLogger(__name__)

# The merge queries accept the staged tables as is and do not enforce string length limits.
_MERGE_SETTINGS = RunSettings(
    "spend_merge", waived_checks=["width", "spend_not_negative"]
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the JSON pages and tier CSV files and return monthly spend per tier."""
    sources = read_tables(spark, data_dir, "feed_responses", "tier_files")
    return refresh.full_refresh(*sources, create_temp_folder(spark))


def refresh_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return each stage's audit record, even if a check fails."""
    root = create_temp_folder(spark)
    try:
        refresh.full_refresh(
            *read_tables(spark, data_dir, "feed_responses", "tier_files"), root
        )
    except CheckFailed as error:
        logger.warning("The refresh was stopped: %s", error)
    retry_count = col("retry_count").cast("bigint")
    stage_runs_df = Warehouse(spark, root).audit.stage_runs()
    return stage_runs_df.select(
        "stage_name", "status", *ROW_COUNT_FIELDS, retry_count, "run_id"
    )


def spend_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reported shipment to its source page element and CSV record."""
    return build_spend_lineage(
        *read_tables(spark, data_dir, "feed_responses", "tier_files")
    )


def ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON pages into the ledgers and return the cleaned shipment snapshot."""
    run = _create_temp_run(spark)
    responses_df = read_table(spark, data_dir, "feed_responses")
    stage = partial(ingest_shipment_pages, run, responses_df)
    return _run_stage_and_read_output(stage, run.warehouse.shipments).select(
        *SHIPMENT_FIELDS
    )


def ingest_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tier CSV files into the ledgers and return the history from the accepted files."""
    run = _create_temp_run(spark)
    files_df = read_table(spark, data_dir, "tier_files")
    stage = partial(ingest_tier_files, run, files_df)
    return _run_stage_and_read_output(stage, run.warehouse.tiers).select(*TIER_FIELDS)


def enrich_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged shipments with the tier and customer name as of the shipment date."""
    run = _create_run_from_staged(spark, data_dir)
    report_stages.enrich_shipments(run)
    return run.warehouse.enriched.read()


def publish_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish monthly spend per tier for the staged shipments."""
    run = _create_temp_run(spark)
    run.warehouse.enriched.replace(enrich(*read_staged(spark, data_dir)))
    stage = partial(report_stages.publish_spend, run)
    return format_report(_run_stage_and_read_output(stage, run.warehouse.report))


def upsert_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the staged shipments; ``action`` holds each row's merge outcome."""
    run = _create_run_from_staged(spark, data_dir, _MERGE_SETTINGS)
    merges.upsert_shipments(run, read_table(spark, data_dir, "shipment_feed"))
    return run.warehouse.shipments.read().select(*SHIPMENT_FIELDS, "action")


def merge_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tier feed into the staged history and return the recomputed validity intervals."""
    run = _create_temp_run(spark, _MERGE_SETTINGS)
    staged_df, feed_df = read_tables(spark, data_dir, "staged_tiers", "tier_feed")
    run.warehouse.tiers.replace(with_end_dates(staged_df))
    merges.merge_tier_history(run, feed_df)
    effective_from = col("tier_updated_date").alias("effective_from")
    merged_df = run.warehouse.tiers.read()
    return merged_df.select(
        "customer_id", effective_from, "effective_to", "customer_name", "tier", "action"
    )


def merge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into the published tables, then republish and return the report."""
    initial_run = _create_run_from_staged(spark, data_dir)
    with suppress(CheckFailed):
        report_stages.enrich_shipments(initial_run)
        report_stages.publish_spend(initial_run)
    run = Run(
        initial_run.warehouse,
        settings=RunSettings("spend_merge", waived_checks=["width"]),
    )

    def merge_and_republish() -> None:
        merges.merge_refresh(
            run, *read_tables(spark, data_dir, "shipment_feed", "tier_feed")
        )
        report_stages.publish_spend(run)

    return format_report(
        _run_stage_and_read_output(merge_and_republish, run.warehouse.report)
    )


def reprocess_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then repair its quarantined records and return those that were merged."""
    run = _create_temp_run(spark, _MERGE_SETTINGS)
    merges.upsert_shipments(run, read_table(spark, data_dir, "shipment_feed"))
    return merges.reprocess_rejections(run)


def report_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report twice, then again after merging the feed, and diff successive versions."""
    run = _create_run_from_staged(spark, data_dir, _MERGE_SETTINGS)
    report = run.warehouse.report

    def publish() -> None:
        publish_version(
            report, run.warehouse.shipments.read(), run.warehouse.tiers.read()
        )

    publish()
    publish()
    merges.upsert_shipments(run, read_table(spark, data_dir, "shipment_feed"))
    publish()
    return diff_report_versions(report, version=2).unionByName(
        diff_report_versions(report, version=3)
    )


def incremental_spend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored report, recomputing only the affected months."""
    shipments_df, history_df = read_staged(spark, data_dir)
    store = MonthlySpend(spark, create_temp_folder(spark))
    store.reload(shipments_df)
    store.rebuild_report(history_df)
    store.merge(read_table(spark, data_dir, "shipment_feed"))
    recomputed_months = store.refresh_report(history_df)
    return store.report.read().withColumn(
        "recomputed", col("year_month").isin(sorted(recomputed_months))
    )


def month_partitioned_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the staged shipments by month, reload the table from the feed and summarise it."""
    staged_df, feed_df = read_tables(
        spark, data_dir, "staged_shipments", "shipment_feed"
    )
    store = MonthlySpend(spark, create_temp_folder(spark))
    store.reload(staged_df)
    store.reload(clean_shipments(feed_df))
    return (
        store.shipments.read()
        .groupBy("year_month")
        .agg(
            count("*").alias("shipment_count"),
            sum_money("shipping_cost").alias("total_spend"),
            F.min("shipment_id").alias("first_shipment_id"),
            F.max("shipment_id").alias("last_shipment_id"),
        )
    )


def _create_temp_run(spark: SparkSession, settings: RunSettings = RunSettings()) -> Run:
    return Run(Warehouse(spark, create_temp_folder(spark)), settings=settings)


def _create_run_from_staged(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> Run:
    """Create a run seeded with the staged tables. File-based tables are referenced, not copied."""
    run = _create_temp_run(spark, settings)
    staged_tables = {
        "staged_shipments": run.warehouse.shipments,
        "staged_tiers": run.warehouse.tiers,
    }
    for name, table in staged_tables.items():
        if is_catalog(data_dir):
            table.replace(read_table(spark, data_dir, name))
        else:
            table.publish([table_path(data_dir, name)])
    return run


def _run_stage_and_read_output(stage: Callable[[], None], table: Snapshot) -> DataFrame:
    """Run a stage and return its output rows, even if a failed check blocked publishing them."""
    try:
        stage()
    except CheckFailed as error:
        if error.rows is None:
            raise
        logger.warning("These rows were not published: %s", error)
        return error.rows
    return table.read()
