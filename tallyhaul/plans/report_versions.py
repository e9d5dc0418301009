"""Compare metrics between published versions of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhaul.functions.periods import timestamp_literal, utc_now
from tallyhaul.operators.changes import old_and_new_columns, diff_snapshots
from tallyhaul.shipping.spend import REPORT_METRICS, REPORT_KEY, spend_report
from tallyhaul.storage.snapshot import Snapshot


def publish_version(
    report: Snapshot, shipments_df: DataFrame, history_df: DataFrame
) -> None:
    """Publish a report version without validation, as the table is only used for comparison."""
    report_df = spend_report(shipments_df, history_df)
    report.replace(report_df.withColumn("calculated_at", timestamp_literal(utc_now())))


def diff_report_versions(report: Snapshot, version: int) -> DataFrame:
    """Return the groups that differ from the previous version, ignoring ``calculated_at``."""
    version_dfs = report.read(version - 1), report.read(version)
    return diff_snapshots(*version_dfs, REPORT_KEY, REPORT_METRICS).select(
        lit(version).alias("version"),
        *REPORT_KEY,
        "change_type",
        *old_and_new_columns("total_shipping_spend", "spend"),
        *old_and_new_columns("shipment_count", "count"),
    )
