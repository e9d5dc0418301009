"""Tier and spend report queries over the staged tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators.temporal import build_validity_intervals
from tallyhaul.reports import estimates, spend, tiers
from tallyhaul.shipping.tiers import tier_history
from tallyhaul.sources.tables import read_staged, read_table
from tallyhaul.storage.scratch import create_temp_folder
from tallyhaul.storage.snapshot import Snapshot


def tier_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier history as validity intervals (SCD Type 2)."""
    history = read_table(spark, data_dir, "staged_tiers")
    return build_validity_intervals(history, ["customer_id"], "tier_updated_date")


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods each customer spent in each tier."""
    return tiers.compute_tier_spells(read_table(spark, data_dir, "staged_tiers"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades and downgrades between tiers."""
    return tiers.count_tier_transitions(read_table(spark, data_dir, "staged_tiers"))


def tier_headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per tier at each month end, and how many shipped that month."""
    return tiers.compute_monthly_headcount(*read_staged(spark, data_dir))


def tier_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipment count and spend in the 90 days before and after each tier change."""
    return tiers.compute_change_impact(*read_staged(spark, data_dir))


def backdated_tier_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged shipments whose tier changes when the new export replaces the stored history."""
    new_history = tier_history(read_table(spark, data_dir, "tier_feed"))
    return tiers.find_restated_shipments(*read_staged(spark, data_dir), new_history)


def current_vs_historical_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how spend would be reattributed if the report used each customer's latest tier."""
    return spend.compute_spend_by_current_tier(*read_staged(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend per tier and month."""
    return spend.get_top_customers(*read_staged(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend, shipments and customers by tier and month, quarter and year, with totals."""
    return spend.rollup(*read_staged(spark, data_dir))


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly spend per tier, with monthly change, prior-year and YTD spend."""
    return spend.compute_spend_trend(*read_staged(spark, data_dir))


def spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tier's monthly spend change by customers who stayed, moved, started or stopped."""
    return spend.compute_spend_bridge(*read_staged(spark, data_dir))


def trailing_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rolling 90-day spend and tier as of each shipment date."""
    return spend.trailing_spend(*read_staged(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per tier and period from stored monthly sketches."""
    sketches = Snapshot(
        spark, create_temp_folder(spark), estimates.CUSTOMER_SKETCHES_SCHEMA
    )
    sketches.replace(estimates.build_customer_sketches(*read_staged(spark, data_dir)))
    return estimates.estimate_active_customers(sketches.read())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of shipping cost per tier and month."""
    return estimates.estimate_cost_quantiles(*read_staged(spark, data_dir))
