"""Analyses of customer tier history and transitions.

Windows run over a customer's history rows or daily shipment aggregates. Each has at most one row
per day, so partition size is bounded by the date range regardless of shipment volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    lag,
    last,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyhaul.functions.periods import month_label, month_number, year_month
from tallyhaul.functions.totals import cast_or_fail
from tallyhaul.operators.temporal import as_of_join, as_of_lookup
from tallyhaul.schemas import TIER_KEY
from tallyhaul.shipping.spend import customer_days
from tallyhaul.shipping.tiers import UNKNOWN_TIER, tier_rank


def get_tier_changes(history: DataFrame) -> DataFrame:
    """Return ``customer_id, change_date, from_tier, to_tier`` for each tier change."""
    return history.select(
        "customer_id",
        col("tier_updated_date").alias("change_date"),
        lag("tier").over(_customer_history_window()).alias("from_tier"),
        col("tier").alias("to_tier"),
    ).filter(col("from_tier") != col("to_tier"))


def compute_tier_spells(history: DataFrame) -> DataFrame:
    """Collapse consecutive same-tier rows into intervals, with duration and version count."""
    numbered = history.select(
        *TIER_KEY,
        "tier",
        row_number().over(_customer_history_window()).alias("row_no"),
        lag("tier").over(_customer_history_window()).alias("previous_tier"),
        count("*").over(Window.partitionBy("customer_id")).alias("rows"),
    )
    spell_end = lead("tier_updated_date").over(_customer_history_window())
    next_row_no = coalesce(
        lead("row_no").over(_customer_history_window()), col("rows") + 1
    )
    return numbered.filter(~col("tier").eqNullSafe(col("previous_tier"))).select(
        "customer_id",
        col("tier_updated_date").alias("spell_start"),
        spell_end.alias("spell_end"),
        "tier",
        datediff(spell_end, "tier_updated_date").alias("days"),
        (next_row_no - col("row_no")).alias("versions"),
    )


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count upgrades and downgrades per month and tier pair."""
    rank_delta = tier_rank("to_tier") - tier_rank("from_tier")
    direction = (
        when(rank_delta > 0, "upgrade")
        .when(rank_delta < 0, "downgrade")
        .alias("direction")
    )
    return (
        get_tier_changes(history)
        .groupBy(
            year_month("change_date").alias("year_month"),
            "from_tier",
            "to_tier",
            direction,
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def get_month_end_tier_intervals(history: DataFrame) -> DataFrame:
    """Return each month-end ``tier`` with its range ``[month, next_month)`` and ``next_tier``."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = month_number("tier_updated_date")
    return (
        history.select("customer_id", "tier", month.alias("month"), "tier_updated_date")
        .withColumn(
            "overtaken",
            lead("month").over(_customer_history_window()).eqNullSafe(col("month")),
        )
        .filter(~col("overtaken"))
        .select(
            "tier",
            "month",
            lead("month").over(customer_window).alias("next_month"),
            lead("tier").over(customer_window).alias("next_tier"),
        )
    )


def compute_monthly_headcount(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Count customers per tier at each month end, and how many shipped that month.

    Headcounts are running totals of +1/-1 deltas, which avoids a row per customer per month.
    """
    deltas = array(
        struct(col("month"), lit(1).alias("change")),
        struct(col("next_month").alias("month"), lit(-1).alias("change")),
    )
    tier_window = Window.partitionBy("tier").orderBy("month")
    last_month = history.agg(month_number(F.max("tier_updated_date"))).scalar()
    headcounts = (
        get_month_end_tier_intervals(history)
        .select("tier", inline(deltas))
        .filter(col("month").isNotNull())
        .groupBy("tier", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn("customer_count", F.sum("change").over(tier_window))
        .withColumn("until", lead("month").over(tier_window) - 1)
        .filter(col("customer_count") > 0)
        .withColumn("until", coalesce("until", last_month))
        .withColumn("month", explode(sequence("month", "until")))
    )
    month_ends = shipments.select("customer_id", last_day("shipment_date").alias("day"))
    tiers = history.select(*TIER_KEY, "tier")
    active_counts = (
        as_of_lookup(
            month_ends.distinct(), tiers, ["customer_id"], "day", "tier_updated_date"
        )
        .groupBy("tier", month_number("day").alias("month"))
        .count()
    )
    return headcounts.join(active_counts, ["tier", "month"], "left").select(
        month_label(col("month")).alias("year_month"),
        "tier",
        "customer_count",
        coalesce("count", lit(0)).alias("shipping_customers"),
    )


def compute_change_impact(
    shipments: DataFrame, history: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare shipment count and spend in the ``window_days`` before and after each tier change.

    The change date counts toward the "after" window.
    """
    changes = get_tier_changes(history)
    daily_activity = customer_days(shipments).withColumnRenamed(
        "shipment_date", "change_date"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        unix_date("change_date")
    )
    windows = {
        "before": customer_window.rangeBetween(-window_days, -1),
        "after": customer_window.rangeBetween(0, window_days - 1),
    }
    metrics = {}
    for name, window in windows.items():
        metrics[f"shipments_{name}"] = coalesce(F.sum("shipments").over(window), lit(0))
        metrics[f"spend_{name}"] = cast_or_fail(
            coalesce(F.sum("spend").over(window), lit(0))
        )
    return (
        changes.unionByName(daily_activity, allowMissingColumns=True)
        .withColumns(metrics)
        .filter(col("to_tier").isNotNull())
        .select(*changes.columns, *metrics)
    )


def find_restated_shipments(
    shipments: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the shipments whose tier differs between two histories.

    The histories are merged into one timeline first, so the shipments are shuffled only once.
    """
    old_tiers = old_history.select(*TIER_KEY, col("tier").alias("old_tier"))
    new_tiers = new_history.select(*TIER_KEY, col("tier").alias("new_tier"))
    tier_cols = ["old_tier", "new_tier"]
    merged_history = (
        old_tiers.unionByName(new_tiers, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(_customer_history_window())
                for name in tier_cols
            }
        )
        .fillna(UNKNOWN_TIER, tier_cols)
        .distinct()
    )
    facts = shipments.select(
        "shipment_id", "customer_id", "shipment_date", "shipping_cost"
    )
    joined = as_of_join(
        facts, merged_history, ["customer_id"], "shipment_date", "tier_updated_date"
    )
    return joined.filter(col("old_tier") != col("new_tier"))


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("tier_updated_date")
