"""Entry points that run the audit jobs and reports on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul import schemas
from tallyhaul.audit import causes, events, health
from tallyhaul.sources.tables import read_table, read_tables
from tallyhaul.storage.scratch import create_temp_folder
from tallyhaul.storage.snapshot import Snapshot


def apply_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending start and end events to the stage attempts table and publish the result."""
    updated = events.apply_to_attempts(
        *read_tables(spark, data_dir, "stage_runs", "stage_events")
    )
    return (
        Snapshot(spark, create_temp_folder(spark), schemas.STAGE_RUNS)
        .replace(updated)
        .rows
    )


def upsert_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run statuses from pending stage events and publish the result."""
    updated = events.apply_to_runs(
        *read_tables(spark, data_dir, "job_runs", "stage_events")
    )
    return (
        Snapshot(spark, create_temp_folder(spark), schemas.JOB_RUNS)
        .replace(updated)
        .rows
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's status with the outcome and row counts of each of its stages."""
    return health.run_audit(*read_tables(spark, data_dir, "job_runs", "stage_runs"))


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, retries and durations per job and stage."""
    return health.compute_stage_reliability(
        *read_tables(spark, data_dir, "job_runs", "stage_runs")
    )


def volume_drop_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose shipment count dropped by half or more from the job's previous run."""
    return health.detect_volume_drops(
        *read_tables(spark, data_dir, "job_runs", "stage_runs")
    )


def run_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck runs, masked failures, missing stages, early starts and row count mismatches."""
    return health.find_inconsistent_runs(
        *read_tables(spark, data_dir, "job_runs", "stage_runs")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's failure streaks and time to recovery."""
    return health.failure_streaks(read_table(spark, data_dir, "job_runs"))


def failure_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed stage attempts by error message template and count each cluster."""
    tables = read_tables(spark, data_dir, "stage_runs", "stage_events")
    return causes.cluster_failure_causes(causes.failed_attempts(*tables))
