"""Attribute shipments to the tier their customer held on the shipment date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhaul.functions.periods import month_label, month_number
from tallyhaul.functions.totals import REPORT_MONEY_TYPE, sum_counts, sum_money
from tallyhaul.operators.temporal import as_of_join, as_of_lookup
from tallyhaul.schemas import SHIPMENT_FIELDS, TIER_FIELDS, TIER_KEY
from tallyhaul.shipping.tiers import UNKNOWN_TIER

REPORT_KEY = ("tier", "year_month")
REPORT_METRICS = ("total_shipping_spend", "shipment_count")

# The highest decimal precision that Spark can store in a long.
DAILY_SPEND_TYPE = "decimal(18,2)"

_AS_OF_COLUMNS = {"at": "shipment_date", "since": "tier_updated_date"}


def enrich(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``tier`` as of each shipment date, defaulting to 'Unknown'."""
    joined = as_of_join(
        shipments.select(*SHIPMENT_FIELDS),
        history.select(*TIER_FIELDS),
        ["customer_id"],
        **_AS_OF_COLUMNS,
    )
    return joined.fillna(UNKNOWN_TIER, ["customer_name", "tier"])


def customer_days(shipments: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``spend`` and the ``shipments`` count by customer and day.

    Tiers change at daily granularity, so this pre-aggregation does not affect report results. It
    also mitigates skew: even a customer with a third of all shipments is reduced to one row per day
    before the shuffle.
    """
    return shipments.groupBy(*within, "customer_id", "shipment_date").agg(
        sum_money("shipping_cost", DAILY_SPEND_TYPE).alias("spend"),
        count("*").alias("shipments"),
    )


def with_tier(
    days: DataFrame, history: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the effective ``tier`` to rows that are already aggregated by customer and day."""
    tiers = history.select(*within, *TIER_KEY, "tier")
    return as_of_lookup(days, tiers, [*within, "customer_id"], **_AS_OF_COLUMNS).fillna(
        UNKNOWN_TIER, ["tier"]
    )


def aggregate_customer_days_with_tier(
    shipments: DataFrame, history: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``customer_days`` with the effective tier, partitioned by customer."""
    return with_tier(customer_days(shipments, within), history, within)


def aggregate_customer_months(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate ``spend`` and ``shipments`` by customer, tier and ``month`` number."""
    return (
        aggregate_customer_days_with_tier(shipments, history)
        .groupBy("customer_id", "tier", month_number("shipment_date").alias("month"))
        .agg(
            sum_money("spend").alias("spend"),
            sum_counts("shipments").alias("shipments"),
        )
    )


def sum_by_tier_month(amounts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum ``spend`` and ``shipments`` by tier and month to produce the spend report rows."""
    return (
        amounts.groupBy(*within, "tier", month_number("shipment_date").alias("month"))
        .agg(
            sum_money("spend", REPORT_MONEY_TYPE).alias("total_shipping_spend"),
            sum_counts("shipments").alias("shipment_count"),
        )
        .select(
            *within,
            "tier",
            month_label(col("month")).alias("year_month"),
            *REPORT_METRICS,
        )
    )


def spend_report(
    shipments: DataFrame, history: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly spend per tier from cleaned shipments and a tier history."""
    return sum_by_tier_month(
        aggregate_customer_days_with_tier(shipments, history, within), within
    )


def report_of_enriched(enriched: DataFrame) -> DataFrame:
    """Compute monthly spend per tier from shipments already enriched with their tier."""
    metric_columns = {"spend": col("shipping_cost"), "shipments": lit(1)}
    return sum_by_tier_month(enriched.withColumns(metric_columns))


def format_report(report: DataFrame) -> DataFrame:
    """Drop audit columns and sort the report by month and tier for display."""
    return report.select(*REPORT_KEY, *REPORT_METRICS).orderBy("year_month", "tier")
