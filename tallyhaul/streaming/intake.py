"""Streaming ingestion of shipment records and JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    window,
)

from tallyhaul import schemas
from tallyhaul.concurrency import run_concurrently
from tallyhaul.operators.rules import (
    REASON_COLUMN,
    is_rejected,
    rejected_rows,
    filter_valid_rows,
)
from tallyhaul.shipping.shipments import classify_shipments, last_per_shipment
from tallyhaul.sources.envelopes import parsed_batch
from tallyhaul.sources.pages import explode_records
from tallyhaul.storage.folded import MergeOnReadTable
from tallyhaul.storage.ledger import Ledger
from tallyhaul.storage.scratch import cached
from tallyhaul.storage.snapshot import Snapshot
from tallyhaul.streaming.job import StreamJob, commit_batch

_PAGE_RECORDS_SCHEMA = (
    "page_no bigint, attempt int, position int, requested_at timestamp_ntz, "
    + schemas.RAW_SHIPMENT_COLUMNS
)
_DAILY_COUNTS_SCHEMA = "request_date date, outcome string, item_count bigint"
_WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, record_count bigint, rejected_count bigint, "
    "rejection_rate double, alert boolean"
)


class ShipmentIngest(StreamJob):
    """Validate records and upsert the valid shipments. Each batch is one run in both ledgers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.raw = Ledger(spark, f"{root}/raw", schemas.SHIPMENT_RECORDS)
        self.rejections = Ledger(
            spark, f"{root}/rejections", schemas.SHIPMENT_REJECTIONS
        )
        self.shipments = MergeOnReadTable(
            spark, f"{root}/shipments", schemas.ORDERED_SHIPMENTS, last_per_shipment
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_shipments(
            stream.withColumn("text", struct(*schemas.SHIPMENT_FIELDS))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            raw_df = batch_df.select("load_order", "text.*", REASON_COLUMN)
            run_concurrently(
                self.spark,
                lambda: self.raw.record(str(batch_id), raw_df),
                lambda: self.rejections.record(str(batch_id), rejected_rows(raw_df)),
                lambda: commit_batch(
                    self.shipments, filter_valid_rows(batch_df), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.shipments.read()


class PageIngest(StreamJob):
    """Quarantine invalid responses, store records from valid ones, and count both per day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        quarantine_schema = f"{schemas.FEED_RESPONSES}, failure string"
        self.quarantine = Ledger(spark, f"{root}/quarantine", quarantine_schema)
        self.raw = Ledger(spark, f"{root}/raw", _PAGE_RECORDS_SCHEMA)
        self.counts = Snapshot(spark, f"{root}/daily_counts", _DAILY_COUNTS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_failed = col("failure").isNotNull()
        with parsed_batch(batch_df) as parsed:
            records = explode_records(
                parsed.filter(~is_failed), "page_no", "attempt", "requested_at"
            )
            quarantine_draft, raw_draft = run_concurrently(
                self.spark,
                lambda: self.quarantine.record(str(batch_id), parsed.filter(is_failed)),
                lambda: self.raw.record(str(batch_id), records),
            )
        request_date = to_date("requested_at")
        outcome = coalesce(REASON_COLUMN, lit("valid"))
        counts = (
            self.counts.read(batch_id)
            .union(quarantine_draft.rows.select(request_date, "failure", lit(1)))
            .union(
                classify_shipments(raw_draft.rows).select(request_date, outcome, lit(1))
            )
            .groupBy("request_date", "outcome")
            .agg(F.sum("item_count").alias("item_count"))
        )
        commit_batch(self.counts, counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class RejectionRateMonitor(StreamJob):
    """Track the rejection rate over sliding 24-hour windows and alert above ``alert_percent``.

    State grows by only four small rows per day, so Spark's windowed aggregation can retain it all.
    """

    output_mode = "complete"
    state_stores = 4

    def __init__(self, spark: SparkSession, root: str, alert_percent: int = 10) -> None:
        super().__init__(spark, root)
        self.alert_percent = alert_percent
        self.windows = Snapshot(spark, f"{root}/windows", _WINDOW_COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        record_count = count("*")
        rejected_count = count_if(is_rejected())
        return (
            classify_shipments(stream)
            .groupBy(window("loaded_at", "24 hours", "6 hours"))
            .agg(
                record_count.alias("record_count"),
                rejected_count.alias("rejected_count"),
                (rejected_count / record_count).alias("rejection_rate"),
                (rejected_count * 100 > record_count * self.alert_percent).alias(
                    "alert"
                ),
            )
            .withColumn("window_start", col("window.start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self.windows, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
