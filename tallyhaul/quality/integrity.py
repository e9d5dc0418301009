"""Constraint checks, referential integrity checks and cross-table reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from tallyhaul.functions.totals import sum_counts, sum_money
from tallyhaul.operators.checks import count_orphans, evaluate_checks
from tallyhaul.operators.rules import is_rejected
from tallyhaul.operators.stacking import union_with_label
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.shipping.constraints import shipment_checks, tier_checks
from tallyhaul.shipping.shipments import classify_shipments, clean_shipments
from tallyhaul.shipping.spend import enrich, report_of_enriched
from tallyhaul.shipping.tiers import tier_history, trim_tiers
from tallyhaul.storage.scratch import materialize

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "stage_runs": ("run_id", "job_runs"),
    "shipment_ledger": ("run_id", "job_runs"),
    "tier_ledger": ("run_id", "job_runs"),
    "stage_events": ("stage_run_id", "stage_runs"),
    "staged_shipments": ("customer_id", "staged_tiers"),
}


def count_constraint_violations(
    shipment_records: DataFrame, tier_records: DataFrame
) -> DataFrame:
    """Count violations of the pre-publish checks in the cleaned but unfiltered feeds."""
    results_by_table = {
        "shipments": evaluate_checks(
            classify_shipments(shipment_records), shipment_checks()
        ),
        "tiers": evaluate_checks(trim_tiers(tier_records), tier_checks()),
    }
    return union_with_label(results_by_table, "table_name")


def orphan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned child rows and keys for each entry in ``FOREIGN_KEYS``."""
    counts_by_table = {
        child: count_orphans(tables[child], tables[parent], key)
        for child, (key, parent) in FOREIGN_KEYS.items()
    }
    return union_with_label(counts_by_table, "child_table")


def reconcile_feeds(shipment_records: DataFrame, tier_records: DataFrame) -> DataFrame:
    """Build every layer of the spend report from the raw feeds and ``reconcile`` them."""
    cleaned = materialize(clean_shipments(shipment_records).select(*SHIPMENT_FIELDS))
    enriched = enrich(cleaned, tier_history(tier_records))
    enriched = materialize(enriched.select("tier", "shipment_date", "shipping_cost"))
    return reconcile(shipment_records, cleaned, enriched, report_of_enriched(enriched))


def reconcile(
    records: DataFrame, cleaned: DataFrame, enriched: DataFrame, report: DataFrame
) -> DataFrame:
    """Return one row of counts and totals computed per layer, with ``ok`` set if they match."""
    valid_id = when(~is_rejected(), col("shipment_id"))
    layer_metrics = [
        classify_shipments(records).agg(
            count("*").alias("feed_rows"),
            count_if(is_rejected()).alias("rejected_rows"),
            (count(valid_id) - count_distinct(valid_id)).alias("superseded_rows"),
        ),
        cleaned.agg(count("*").alias("clean_rows")),
        enriched.agg(
            count("*").alias("enriched_rows"),
            sum_money("shipping_cost").alias("detail_total"),
            count_distinct("tier").alias("distinct_tiers"),
        ),
        report.agg(
            count("*").alias("report_rows"),
            sum_counts("shipment_count").alias("reported_shipments"),
            sum_money("total_shipping_spend").alias("report_total"),
        ),
    ]
    metric_columns = (
        "feed_rows rejected_rows superseded_rows clean_rows enriched_rows report_rows "
        "reported_shipments detail_total report_total distinct_tiers"
    ).split()
    reconciliation_condition = """
        feed_rows = rejected_rows + superseded_rows + clean_rows
        AND clean_rows = enriched_rows
        AND enriched_rows = reported_shipments
        AND abs(detail_total - report_total) < 0.01
    """
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_metrics,
        )
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .withColumn("ok", expr(reconciliation_condition))
    )
