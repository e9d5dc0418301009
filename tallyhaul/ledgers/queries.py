"""Queries that run the ledger analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.ledgers import replay, runs
from tallyhaul.schemas import SHIPMENT_VERSIONS
from tallyhaul.sources.tables import read_table, read_tables
from tallyhaul.storage.scratch import create_temp_folder
from tallyhaul.storage.snapshot import Snapshot


def latest_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the most recent run."""
    return runs.get_latest_run_rows(read_table(spark, data_dir, "shipment_ledger"))


def ledger_runs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's runs, loads and rows by run status, including unsuccessful runs."""
    return runs.summarize_by_run_status(
        *read_tables(spark, data_dir, "shipment_ledger", "job_runs")
    )


def approx_ledger_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct records by run to show how much compaction would save."""
    return runs.estimate_growth(read_table(spark, data_dir, "shipment_ledger"))


def ledger_run_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each past run read, rejected, superseded and wrote."""
    return replay.compute_run_accounting(read_table(spark, data_dir, "shipment_ledger"))


def ledger_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned shipments added, removed or changed between consecutive runs."""
    return replay.diff_shipments(read_table(spark, data_dir, "shipment_ledger"))


def tier_ledger_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier history changes between consecutive runs, flagging backdated ones."""
    return replay.diff_tier_histories(read_table(spark, data_dir, "tier_ledger"))


def replay_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly report of every past run from that run's input snapshots."""
    return replay.replay_reports(
        *read_tables(spark, data_dir, "shipment_ledger", "tier_ledger")
    )


def report_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the changes in report metrics between consecutive runs by cause."""
    return replay.attribute_report_changes(
        *read_tables(spark, data_dir, "shipment_ledger", "tier_ledger")
    )


def compact_ledger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily full snapshots into an SCD Type 2 table of shipment versions."""
    table = Snapshot(spark, create_temp_folder(spark), SHIPMENT_VERSIONS)
    table.replace(
        replay.build_shipment_versions(read_table(spark, data_dir, "shipment_ledger"))
    )
    return table.read()
