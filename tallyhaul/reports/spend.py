"""Drill-down analyses for the spend report.

Each starts from one row per customer and day, partitioned by customer. This avoids further
shuffles for per-customer operations and prevents skew from high-volume customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyhaul.functions.periods import month_label, month_number, month_start
from tallyhaul.functions.totals import sum_counts, cast_or_fail, sum_money
from tallyhaul.operators.dedup import top_n_per_group
from tallyhaul.shipping.spend import (
    aggregate_customer_months,
    aggregate_customer_days_with_tier,
)
from tallyhaul.shipping.tiers import UNKNOWN_TIER, get_latest_tiers
from tallyhaul.storage.scratch import materialize

ALL_TIME = "all"
ALL_TIERS = "(all)"


def compute_spend_by_current_tier(
    shipments: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly spend by the tier as of the shipment date and the current tier."""
    current_tiers = get_latest_tiers(history).withColumnRenamed("tier", "current_tier")
    return (
        aggregate_customer_months(shipments, history)
        .join(current_tiers, "customer_id", "left")
        .fillna(UNKNOWN_TIER, ["current_tier"])
        .groupBy(_year_month(), col("tier").alias("historical_tier"), "current_tier")
        .agg(sum_counts("shipments").alias("shipment_count"), _total_spend())
    )


def get_top_customers(
    shipments: DataFrame, history: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by spend per tier and month, with their share of its total."""
    customer_months = materialize(aggregate_customer_months(shipments, history))
    group_cols = ["tier", "month"]
    totals = customer_months.groupBy(*group_cols).agg(F.sum("spend").alias("whole"))
    share = try_divide(col("spend").cast("double"), col("whole").cast("double"))
    return (
        top_n_per_group(
            customer_months, group_cols, [desc("spend"), "customer_id"], n, "spend_rank"
        )
        .join(totals, group_cols)
        .select(
            "tier",
            _year_month(),
            "spend_rank",
            "customer_id",
            col("spend").alias("total_spend"),
            col("shipments").alias("shipment_count"),
            share.alias("share"),
        )
    )


def rollup(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up spend, shipments and distinct customers by month, quarter, year and overall."""
    first_day = month_start(col("month"))
    period_labels = (
        date_format(first_day, pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    )
    return (
        aggregate_customer_months(shipments, history)
        .withColumn("period", explode(array(*period_labels, lit(ALL_TIME))))
        .withColumn("tier", explode(array("tier", lit(ALL_TIERS))))
        .groupBy("period", "tier")
        .agg(
            _total_spend(),
            sum_counts("shipments").alias("shipment_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def compute_spend_trend(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Return gap-filled monthly spend per tier, with monthly change, prior-year and YTD spend."""
    month = col("month")
    tier_window = Window.partitionBy("tier").orderBy("month")
    first_month, last_month = _month_bounds(shipments)
    # Each row generates the missing months before it; a tier's last row also generates those after.
    gap_start = coalesce(col("previous") + 1, first_month)
    gap_end = when(isnull("following"), last_month).otherwise(month)
    gap_filled = (
        aggregate_customer_days_with_tier(shipments, history)
        .groupBy("tier", month_number("shipment_date").alias("month"))
        .agg(sum_money("spend").alias("spend"))
        .withColumn("previous", lag(month).over(tier_window))
        .withColumn("following", lead(month).over(tier_window))
        .withColumns({"spent_in": month, "covered": sequence(gap_start, gap_end)})
        .withColumn("month", explode("covered"))
        .withColumn("spend", when(month == col("spent_in"), col("spend")).otherwise(0))
    )
    previous_spend = lag("spend").over(tier_window)
    ytd_window = Window.partitionBy("tier", floor(month / 12)).orderBy("month")
    return gap_filled.select(
        "tier",
        _year_month(),
        col("spend").alias("total_spend"),
        (col("spend") - previous_spend).cast("decimal(20,2)").alias("monthly_change"),
        lag("spend", 12).over(tier_window).alias("prior_year_spend"),
        cast_or_fail(F.sum("spend").over(ytd_window)).alias("year_to_date"),
    )


def compute_spend_bridge(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Split each tier's monthly spend change by customers who stayed, moved, started or stopped.

    Each (customer, tier, month) row feeds two month-over-month comparisons: as the current
    spend for its own month and as the previous spend for the next.
    """
    month, spend = col("month"), col("spend")

    def has_shipments(month_offset: int, *partition_cols: str) -> Column:
        offset_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("month")
            .rangeBetween(month_offset, month_offset)
        )
        return count("*").over(offset_window) > 0

    def build_comparison(
        report_month: Column, is_new: bool, month_offset: int
    ) -> Column:
        return struct(
            report_month.alias("month"),
            lit(is_new).alias("is_new"),
            has_shipments(month_offset, "customer_id", "tier").alias("stays"),
            has_shipments(month_offset, "customer_id").alias("active"),
        )

    is_new = col("is_new")
    is_retained = col("stays")
    is_active = col("active")
    components = {
        "previous_spend": when(~is_new, spend),
        "retained_change": when(is_retained, when(is_new, spend).otherwise(-spend)),
        "moved_in": when(is_new & is_active & ~is_retained, spend),
        "started": when(is_new & ~is_active, spend),
        "moved_out": when(~is_new & is_active & ~is_retained, spend),
        "stopped": when(~is_new & ~is_active, spend),
        "total_spend": when(is_new, spend),
    }
    first_month, last_month = _month_bounds(shipments)
    return (
        aggregate_customer_months(shipments, history)
        .withColumn(
            "roles",
            array(
                build_comparison(month, True, -1), build_comparison(month + 1, False, 1)
            ),
        )
        .select("tier", "spend", inline("roles"))
        .groupBy("tier", "month")
        .agg(*(sum_money(amount).alias(name) for name, amount in components.items()))
        .filter((month > first_month) & (month <= last_month))
        .select("tier", _year_month(), *components)
    )


def trailing_spend(
    shipments: DataFrame, history: DataFrame, window_days: int = 90
) -> DataFrame:
    """Return each customer's daily spend and rolling totals for ``window_days`` ending that day."""
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("shipment_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        aggregate_customer_days_with_tier(shipments, history)
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(trailing_window)
                for name in ("spend", "shipments")
            }
        )
        .select(
            "customer_id",
            "shipment_date",
            "tier",
            cast_or_fail(col("spend")).alias("day_spend"),
            cast_or_fail(col("all_spend")).alias("trailing_spend"),
            col("all_shipments").alias("trailing_count"),
        )
    )


def _year_month() -> Column:
    return month_label(col("month")).alias("year_month")


def _total_spend() -> Column:
    return sum_money("spend").alias("total_spend")


def _month_bounds(shipments: DataFrame) -> list[Column]:
    """Return the first and last months with shipments, as scalar subqueries."""
    return [
        shipments.agg(month_number(agg_func("shipment_date"))).scalar()
        for agg_func in (F.min, F.max)
    ]
