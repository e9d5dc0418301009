"""Incremental maintenance of the spend report: apply deltas instead of recomputing it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    last,
    lead,
    lit,
    row_number,
    struct,
    trunc,
)

from tallyhaul import schemas
from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.periods import year_month
from tallyhaul.functions.totals import (
    REPORT_MONEY_TYPE,
    WIDE_MONEY_TYPE,
    sum_counts,
    cast_or_fail,
    sum_money,
)
from tallyhaul.operators.stacking import union_with_label
from tallyhaul.shipping.shipments import last_per_shipment, get_valid_shipments
from tallyhaul.shipping.spend import DAILY_SPEND_TYPE, REPORT_KEY, with_tier
from tallyhaul.shipping.tiers import UNKNOWN_TIER, first_per_day, get_well_formed_tiers
from tallyhaul.storage.bucketed import BucketedTable
from tallyhaul.storage.scratch import cached
from tallyhaul.storage.snapshot import Snapshot
from tallyhaul.streaming.job import StreamJob, commit_batch

_CUSTOMER_DAYS = f"customer_id string, shipment_date date, spend {DAILY_SPEND_TYPE}, shipments bigint"
# Wider than the published report: a total may overflow that type until its correction arrives.
_RUNNING_REPORT = schemas.SPEND_REPORT.replace(REPORT_MONEY_TYPE, WIDE_MONEY_TYPE)


class _ReportJob(StreamJob):
    """Base class with the state tables and update logic shared by both report jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.shipments = BucketedTable(
            spark,
            f"{root}/shipments",
            schemas.ORDERED_SHIPMENTS,
            last_per_shipment,
            "shipment_id",
        )
        self.report = Snapshot(spark, f"{root}/report", _RUNNING_REPORT)

    def result(self) -> DataFrame:
        total = cast_or_fail(col("total_shipping_spend"), REPORT_MONEY_TYPE)
        return self.report.read().withColumn("total_shipping_spend", total)

    def _contenders(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Upsert valid records; return them, flagged ``is_new``, with stored rows for their IDs."""
        incoming = commit_batch(self.shipments, get_valid_shipments(records), batch_id)
        existing_df = self.shipments.read_matching(
            incoming.rows, batch_id, incoming.metrics["key_count"]
        )
        return union_with_label({False: existing_df, True: incoming.rows}, "is_new")

    def _book_amounts(self, tiered_deltas_df: DataFrame, batch_id: int) -> None:
        """Merge spend and shipment count deltas into the report by tier and month."""
        deltas_df = tiered_deltas_df.select(
            "tier", year_month("shipment_date"), "spend", "shipments"
        )
        report_df = (
            self.report.read(batch_id)
            .union(deltas_df)
            .groupBy(*REPORT_KEY)
            .agg(
                sum_money("total_shipping_spend").alias("total_shipping_spend"),
                sum_counts("shipment_count").alias("shipment_count"),
            )
        )
        commit_batch(self.report, report_df.filter(col("shipment_count") > 0), batch_id)


class SpendByTier(_ReportJob):
    """Maintain the spend report from a shipment stream and a static tier history."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        super().__init__(spark, root)
        self.history = history

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_daily_deltas(
                _compute_spend_deltas(self._contenders(batch, batch_id))
            )
        ) as deltas_df:
            customers_df = deltas_df.select("customer_id").distinct()
            history_df = self.history.join(customers_df, "customer_id", "left_semi")
            self._book_amounts(with_tier(deltas_df, history_df), batch_id)


class SpendWithTierChanges(_ReportJob):
    """Maintain the report from shipment and tier streams, restating spend for late tier updates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{schemas.STAGED_TIERS}, source_row_number bigint"
        key = "customer_id"
        self.tiers = BucketedTable(spark, f"{root}/tiers", schema, first_per_day, key)
        self.days = BucketedTable(
            spark, f"{root}/customer_days", _CUSTOMER_DAYS, _aggregate_daily_deltas, key
        )

    @staticmethod
    def combine(shipment_records: DataFrame, tier_records: DataFrame) -> DataFrame:
        """Union both streams into this job's single input so that they share a checkpoint."""
        return shipment_records.unionByName(tier_records, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply shipment deltas; reverse and reapply the totals of customers with tier updates."""
        is_shipment = col("load_order").isNotNull()
        versions_df, tier_updates = run_concurrently(
            self.spark,
            lambda: self._contenders(batch.filter(is_shipment), batch_id),
            lambda: commit_batch(
                self.tiers, get_well_formed_tiers(batch.filter(~is_shipment)), batch_id
            ),
        )
        deltas = commit_batch(self.days, _compute_spend_deltas(versions_df), batch_id)
        updated_keys_df = _get_distinct_customers(tier_updates.rows)
        affected_keys_df = _get_distinct_customers(tier_updates.rows, deltas.rows)
        updated_count = tier_updates.metrics["key_count"]
        affected_count = max(updated_count, deltas.metrics["key_count"])
        existing_tiers_df = self.tiers.read_matching(
            affected_keys_df, batch_id, affected_count
        )
        existing_daily_df = self.days.read_matching(
            updated_keys_df, batch_id, updated_count
        )
        daily_df = union_with_label(
            {True: existing_daily_df, False: deltas.rows}, "is_booked"
        )
        with cached(
            _aggregate_monthly_tier_changes(
                daily_df, _pair_old_and_new_tiers(existing_tiers_df, tier_updates.rows)
            )
        ) as monthly_df:
            reversals_df = _negate_measures(monthly_df.filter("is_booked")).withColumn(
                "tier", col("old_tier")
            )
            self._book_amounts(reversals_df.unionByName(monthly_df), batch_id)


def _compute_spend_deltas(versions_df: DataFrame) -> DataFrame:
    """Emit a delta for each shipment's new latest version and a reversal of the one it replaces.

    Batches are deduplicated on write, so even a hot key has only a few versions.
    """
    latest_first_window = Window.partitionBy("shipment_id").orderBy(
        desc("load_order"), "is_new"
    )

    def build_delta(sign: int) -> Column:
        measures = (col("shipping_cost") * sign).alias("spend"), lit(sign).alias(
            "shipments"
        )
        return struct("customer_id", "shipment_date", *measures)

    return (
        versions_df.withColumn("place", row_number().over(latest_first_window))
        .withColumn("taken_back", lead(build_delta(-1)).over(latest_first_window))
        .filter(col("is_new") & (col("place") == 1))
        .select(inline(array(build_delta(1), "taken_back")))
        .dropna(subset="shipments")
    )


def _get_distinct_customers(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select("customer_id") for df in dfs)).distinct()


def _pair_old_and_new_tiers(known: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updated history with ``tier`` as a struct of each date's ``old`` and ``new``."""
    old_df = first_per_day(known).withColumn("old_tier", col("tier"))
    # The range frame includes all rows of the same date, so an update sees the row it may replace.
    running_window = Window.partitionBy("customer_id").orderBy("tier_updated_date")
    combined_df = old_df.unionByName(updates_df, allowMissingColumns=True).withColumn(
        "old_tier", last("old_tier", ignorenulls=True).over(running_window)
    )
    tier_pair = struct(col("old_tier").alias("old"), col("tier").alias("new"))
    return first_per_day(combined_df).withColumn("tier", tier_pair)


def _aggregate_monthly_tier_changes(days: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate daily totals by month, ``old_tier`` and new ``tier``. The result stays small."""
    return (
        with_tier(days, history)
        .groupBy(
            "is_booked",
            col("tier.old").alias("old_tier"),
            col("tier.new").alias("tier"),
            trunc("shipment_date", "month").alias("shipment_date"),
        )
        .agg(F.sum("spend").alias("spend"), F.sum("shipments").alias("shipments"))
        .fillna(UNKNOWN_TIER, ["old_tier", "tier"])
    )


def _aggregate_daily_deltas(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("customer_id", "shipment_date")
        .agg(
            sum_money("spend", DAILY_SPEND_TYPE).alias("spend"),
            F.sum("shipments").alias("shipments"),
        )
        .filter((col("spend") != 0) | (col("shipments") != 0))
    )


def _negate_measures(days: DataFrame) -> DataFrame:
    return days.withColumns({"spend": -col("spend"), "shipments": -col("shipments")})
