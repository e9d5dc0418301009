"""Customer-level anomaly detection for shipments that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhaul.functions.text import comparable_id
from tallyhaul.functions.totals import sum_counts, sum_money
from tallyhaul.operators.components import connected_components
from tallyhaul.operators.near_match import nearest_within_one_edit
from tallyhaul.operators.quantiles import compute_exact_quantiles
from tallyhaul.operators.skew import HotKeys, salted_join
from tallyhaul.shipping.shipments import get_valid_shipments
from tallyhaul.shipping.spend import customer_days
from tallyhaul.storage.scratch import materialize

_CUSTOMER_KEY = ["customer_id"]


def unknown_tier_customers(shipments_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Sum 'Unknown' spend by customer and cause: no tier history, or shipped before first tier."""
    first_tiers_df = history_df.groupBy("customer_id").agg(
        F.min("tier_updated_date").alias("first_tier_date")
    )
    has_no_history = isnull("first_tier_date")
    cause = when(has_no_history, "not_listed").otherwise("before_first_tier")
    return (
        customer_days(shipments_df)
        .join(first_tiers_df, "customer_id", "left")
        .filter(has_no_history | (col("shipment_date") < col("first_tier_date")))
        .groupBy("customer_id", cause.alias("cause"), "first_tier_date")
        .agg(
            sum_counts("shipments").alias("shipment_count"),
            sum_money("spend").alias("total_spend"),
            F.min("shipment_date").alias("first_shipment_date"),
            F.max("shipment_date").alias("last_shipment_date"),
        )
    )


def suggest_customer_ids(shipments_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Suggest a known ID within edit distance 1 for each customer ID with no tier history."""
    known_ids_df = history_df.select("customer_id").distinct()
    unmatched_df = materialize(
        shipments_df.groupBy("customer_id")
        .agg(count("*").alias("shipment_count"))
        .join(known_ids_df, "customer_id", "left_anti")
        .withColumn("text", comparable_id("customer_id"))
    )
    candidates_df = known_ids_df.select(
        comparable_id("customer_id"), "customer_id"
    ).toDF("text", "label")
    return unmatched_df.join(
        nearest_within_one_edit(unmatched_df, candidates_df), "text"
    ).select(
        "customer_id",
        col("matches").alias("candidate_count"),
        col("label").alias("suggested_id"),
        "distance",
        "shipment_count",
    )


def find_linked_accounts(records: DataFrame) -> DataFrame:
    """Group customers that share shipment IDs, directly or transitively.

    Each customer on a shipment is linked only to that shipment's lowest customer ID. This gives the
    same connected components as linking all pairs, but needs just one edge per customer, even for a
    placeholder shipment ID shared by thousands.
    """
    shipment_customers_df = materialize(
        get_valid_shipments(records).select("shipment_id", "customer_id").distinct()
    )
    shared_shipments_df = (
        shipment_customers_df.groupBy("shipment_id")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(col("lowest") != col("highest"))
    )
    edges_df = salted_join(
        shipment_customers_df, materialize(shared_shipments_df), ["shipment_id"]
    )
    components_df = connected_components(
        edges_df.select("lowest", "customer_id").toDF("a", "b")
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_df = salted_join(components_df, groups_df, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        shipment_customers_df.select("customer_id")
        .distinct()
        .join(linked_df, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_cost_outliers(
    shipments_df: DataFrame, min_shipments: int = 10, factor: int = 10
) -> DataFrame:
    """Find shipments over ``factor`` median absolute deviations from the customer's median cost."""
    hot_keys = HotKeys.find(shipments_df, _CUSTOMER_KEY)
    abs_deviation = F.abs(col("shipping_cost") - col("median_cost")).cast(
        "decimal(12,2)"
    )
    cost_counts_df = materialize(
        shipments_df.groupBy("customer_id", "shipping_cost").count()
    )
    medians_df = materialize(
        compute_exact_quantiles(
            cost_counts_df,
            _CUSTOMER_KEY,
            "shipping_cost",
            {"median_cost": 50},
            hot_keys,
        )
        .filter(col("count") >= min_shipments)
        .drop("count")
    )
    deviation_counts_df = (
        hot_keys.join(cost_counts_df, medians_df)
        .groupBy("customer_id", abs_deviation.alias("deviation"))
        .agg(F.sum("count").alias("count"))
    )
    customer_stats_df = materialize(
        compute_exact_quantiles(
            deviation_counts_df,
            _CUSTOMER_KEY,
            "deviation",
            {"median_deviation": 50},
            hot_keys,
        )
        .filter(col("median_deviation") > 0)
        .join(medians_df, "customer_id")
    )
    return (
        hot_keys.join(
            shipments_df.select("shipment_id", "customer_id", "shipping_cost"),
            customer_stats_df,
        )
        .filter(abs_deviation > col("median_deviation") * factor)
        .select(
            "shipment_id",
            "customer_id",
            "shipping_cost",
            "median_cost",
            "median_deviation",
        )
    )
