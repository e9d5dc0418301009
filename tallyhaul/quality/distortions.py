"""Detect records that pass validation but still distort or restate the spend report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhaul.functions.periods import month_label, month_number
from tallyhaul.functions.text import comparable_id
from tallyhaul.functions.totals import cast_or_fail, sum_money
from tallyhaul.operators.checks import find_duplicate_keys
from tallyhaul.shipping.shipments import clean_shipments


def find_near_duplicate_ids(records: DataFrame) -> DataFrame:
    """Shipments that count more than once because their ids differ only in case, spaces or tabs.

    ``excess_spend`` is what the report would lose if only the last spelling counted.
    """
    latest_cost = max_by("shipping_cost", "load_order")
    return find_duplicate_keys(
        clean_shipments(records).withColumn(
            "comparable_id", comparable_id("shipment_id")
        ),
        ["comparable_id"],
        max_by("shipment_id", "load_order").alias("latest_shipment_id"),
        sum_money("shipping_cost").alias("counted_spend"),
        cast_or_fail(F.sum("shipping_cost") - latest_cost).alias("excess_spend"),
    )


def find_implausible_dates(
    records: DataFrame, days_ahead: int = 31, years_back: int = 5
) -> DataFrame:
    """Find clean shipments dated long before or after their load date, e.g. placeholder dates."""
    shipment_date = col("shipment_date")
    load_date = to_date("loaded_at")
    problem = when(shipment_date > date_add(load_date, days_ahead), "far_future").when(
        shipment_date < add_months(load_date, -12 * years_back), "far_past"
    )
    return (
        clean_shipments(records)
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .select(
            "shipment_id",
            "customer_id",
            "shipping_cost",
            shipment_date,
            "loaded_at",
            "problem",
        )
    )


def spend_as_known(records: DataFrame) -> DataFrame:
    """Return point-in-time snapshots of monthly spend as of each month end (``known_by``).

    A month's snapshots run from the first month in which it had a shipment to the feed's last load
    month, so the rows for one ``known_by`` form the complete report as of that time.

    Computed from deltas to avoid rebuilding the report for every month: each new latest version of
    a shipment adds one entry and reverses the previous version's. After deduplication, an id has
    at most one version per load month.
    """
    with_load_month = records.withColumn("known_by", month_number(to_date("loaded_at")))
    version = struct("load_order", "shipment_date", "shipping_cost")
    shipment_window = Window.partitionBy("shipment_id").orderBy("known_by")
    prior_months_window = shipment_window.rowsBetween(Window.unboundedPreceding, -1)
    deltas = (
        clean_shipments(with_load_month, within=["known_by"])
        .withColumn("leader", F.max(version).over(prior_months_window))
        .filter(isnull("leader") | (col("load_order") > col("leader.load_order")))
        .select(
            "known_by", inline(array(_entry(version, 1), _entry(col("leader"), -1)))
        )
        .dropna(subset="month")
        .groupBy("month", "known_by")
        .agg(
            sum_money("spend").alias("spend_change"),
            F.sum("shipments").alias("shipments"),
        )
        .filter("spend_change != 0 OR shipments != 0")
    )
    running_window = Window.partitionBy("month").orderBy("known_by")
    known_by = col("known_by")
    valid_to = coalesce(lead(known_by).over(running_window) - 1, col("last_arrival"))
    spend_change = when(col("as_of") == known_by, col("spend_change")).otherwise(0)
    return (
        deltas.withColumn("last_arrival", with_load_month.agg(F.max(known_by)).scalar())
        .withColumn("holds_until", valid_to)
        .withColumn(
            "total_spend", cast_or_fail(F.sum("spend_change").over(running_window))
        )
        .withColumn("shipment_count", F.sum("shipments").over(running_window))
        .withColumn("as_of", explode(sequence(known_by, "holds_until")))
        .select(
            month_label(col("month")).alias("year_month"),
            month_label(col("as_of")).alias("known_by"),
            spend_change.alias("spend_change"),
            "total_spend",
            "shipment_count",
        )
    )


def _entry(record: Column, sign: int) -> Column:
    return struct(
        month_number(record["shipment_date"]).alias("month"),
        (record["shipping_cost"] * sign).alias("spend"),
        lit(sign).alias("shipments"),
    )
