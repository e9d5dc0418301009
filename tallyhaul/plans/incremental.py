"""Incremental loads whose write cost scales with the size of the change, not of the table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, to_date, trunc

from tallyhaul import schemas
from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.periods import timestamp_literal, year_month
from tallyhaul.functions.text import blank_to_null
from tallyhaul.functions.totals import sum_money
from tallyhaul.operators.changes import diff_snapshots
from tallyhaul.operators.stacking import union_with_label
from tallyhaul.shipping.shipments import (
    clean_shipments,
    last_per_shipment,
    get_rejected_shipments,
    get_valid_shipments,
)
from tallyhaul.shipping.spend import spend_report
from tallyhaul.storage.folded import MergeOnReadTable
from tallyhaul.storage.ledger import Ledger
from tallyhaul.storage.monthly import MonthlySnapshot
from tallyhaul.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class IncrementalRunResult:
    """Row counts for one incremental run, and the resulting watermark as an ISO 8601 string."""

    rows_read: int = 0
    rows_rejected: int = 0
    watermark: str | None = None


class IncrementalExtract:
    """A shipment snapshot that ingests only the records that arrived since the last run.

    Runs are numbered from 1, and each publishes the snapshot version with the same number.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.rejections = Ledger(
            spark, f"{root}/rejections", schemas.SHIPMENT_REJECTIONS
        )
        self.shipments = MergeOnReadTable(
            spark, f"{root}/shipments", schemas.ORDERED_SHIPMENTS, last_per_shipment
        )

    def run(
        self, source: DataFrame, arrival_date: str | None = None
    ) -> IncrementalRunResult:
        """Load the records whose ``loaded_at`` is above the watermark, in one scan of the source.

        If the source is partitioned by the date of ``loaded_at``, pass that column's name as
        ``arrival_date`` to prune the partitions before the watermark.

        The watermark is stored in the snapshot version's metadata, so both commit atomically. A run
        that fails before committing is retried under the same number and overwrites its rejections.
        """
        version = self.shipments.version()
        run_no = version.number + 1
        watermark = IncrementalRunResult(**version.notes).watermark
        if watermark:
            source = source.filter(col("loaded_at") > timestamp_literal(watermark))
        if watermark and arrival_date:
            source = source.filter(
                col(arrival_date) >= to_date(timestamp_literal(watermark))
            )
        batch_df, metrics = materialize_with_metrics(
            source, read=count("*"), newest=F.max("loaded_at")
        )
        if not metrics["read"]:
            self.shipments.publish(version.folders, watermark=watermark)
            return IncrementalRunResult(watermark=watermark)
        changes, rejections = run_concurrently(
            self.spark,
            lambda: self.shipments.draft(get_valid_shipments(batch_df)),
            lambda: self.rejections.record(
                str(run_no), get_rejected_shipments(batch_df)
            ),
        )
        result = IncrementalRunResult(
            metrics["read"], rejections.row_count, metrics["newest"].isoformat()
        )
        self.shipments.commit(changes, **asdict(result))
        return result

    def history(self, run_numbers: Iterable[int]) -> DataFrame:
        """Return each run's metrics, with the row count and total spend of its snapshot."""

        def summarise_run(run_no: int) -> DataFrame:
            result = IncrementalRunResult(**self.shipments.version(run_no).notes)
            return self.shipments.read(run_no).agg(
                lit(result.rows_read).cast("bigint").alias("rows_read"),
                lit(result.rows_rejected).cast("bigint").alias("rows_rejected"),
                timestamp_literal(result.watermark).alias("watermark"),
                count("*").alias("snapshot_rows"),
                sum_money("shipping_cost").alias("snapshot_spend"),
            )

        return union_with_label(
            {run_no: summarise_run(run_no) for run_no in run_numbers}, "run_no"
        )


class MonthlySpend:
    """Shipments and their report, partitioned by month so unchanged months are never rewritten."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.report = MonthlySnapshot(
            spark, f"{root}/report", schemas.SPEND_REPORT, ["tier"]
        )
        self.shipments = MonthlySnapshot(
            spark,
            f"{root}/shipments",
            f"{schemas.SHIPMENTS}, year_month string",
            ["shipment_id"],
        )

    def reload(self, shipments: DataFrame) -> None:
        """Overwrite all stored shipments, dropping any months missing from the new data."""
        self.shipments.replace(_with_year_month(shipments))

    def merge(self, records: DataFrame) -> None:
        """Upsert raw records, rewriting the old and new month partitions of changed shipments."""
        # Unlike the outer join after it, the semi-join needs no shuffle when the feed is small.
        ids = records.select(
            blank_to_null("shipment_id").alias("shipment_id")
        ).distinct()
        existing = self.shipments.read().join(ids, "shipment_id", "left_semi")
        changed = materialize(
            diff_snapshots(
                existing,
                clean_shipments(records),
                ids.columns,
                schemas.SHIPMENT_VALUE_FIELDS,
            )
            .filter(col("new").isNotNull())
            .select("shipment_id", "new.*", col("old.shipment_date").alias("old_date"))
        )
        dates = changed.select(
            explode(array("shipment_date", "old_date")).alias("day")
        ).dropna()
        month_starts = dates.select(trunc("day", "month").alias("day")).distinct()
        months = {
            month for (month,) in month_starts.select(year_month("day")).collect()
        }
        if months:
            unchanged = self.shipments.read_months(months).join(
                changed, "shipment_id", "left_anti"
            )
            upserts = _with_year_month(changed.drop("old_date"))
            self.shipments.replace_months(months, unchanged.unionByName(upserts))

    def refresh_report(self, tier_history: DataFrame) -> set[str]:
        """Recompute and return the months whose shipments changed since the last report refresh.

        The report's metadata records the shipments version it was built from, so the next call
        recovers from a failure between a merge and this step.
        """
        current_version = self.shipments.version().number
        last_processed_version = self.report.version().notes.get("shipments_version", 0)
        stale_months = self.shipments.months_changed_since(last_processed_version)
        if stale_months:
            report_df = spend_report(
                self.shipments.read_months(stale_months), tier_history
            )
            self.report.replace_months(
                stale_months, report_df, shipments_version=current_version
            )
        return stale_months

    def rebuild_report(self, tier_history: DataFrame) -> None:
        """Recompute every month. Required after the tier history changes."""
        current_version = self.shipments.version().number
        report_df = spend_report(self.shipments.read(current_version), tier_history)
        self.report.replace(report_df, shipments_version=current_version)


def _with_year_month(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("year_month", year_month("shipment_date"))
