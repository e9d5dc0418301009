"""Warehouse status metrics, computed from the stored tables rather than the audit row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallyhaul.audit import names
from tallyhaul.functions.totals import WIDE_MONEY_TYPE, sum_money
from tallyhaul.operators.stacking import union_with_label
from tallyhaul.plans.warehouse import Warehouse
from tallyhaul.storage.ledger import Ledger


def stage_status(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return a run's attempts per stage, with each output table's current row count and spend."""
    outputs = {
        names.EXTRACT_SHIPMENTS: (warehouse.shipments, sum_money("shipping_cost")),
        names.EXTRACT_TIERS: (warehouse.tiers, lit(None).cast(WIDE_MONEY_TYPE)),
        names.TRANSFORM: (warehouse.enriched, sum_money("shipping_cost")),
        names.LOAD_ANALYTICS: (warehouse.report, sum_money("total_shipping_spend")),
    }
    row_count = count("*").alias("published_rows")
    totals_by_stage = {
        stage: table.read().agg(row_count, spend.alias("published_spend"))
        for stage, (table, spend) in outputs.items()
    }
    failed_count = count_if(col("status") == names.FAILED)
    return (
        warehouse.audit.stage_runs(run_id)
        .groupBy("stage_name")
        .agg(count("*").alias("attempts"), failed_count.alias("failed_attempts"))
        .join(union_with_label(totals_by_stage, "stage_name"), "stage_name", "right")
        .fillna(0, ["attempts", "failed_attempts"])
    )


def get_ledger_status(warehouse: Warehouse, run_ids: Sequence[str]) -> DataFrame:
    """Return row count, distinct raw ID count and max load order per run and shipment ledger."""
    metrics = (
        count("*").alias("row_count"),
        count_distinct("shipment_id").alias("distinct_shipment_ids"),
        F.max("load_order").alias("last_load_order"),
    )

    def aggregate_by_run(ledger: Ledger) -> DataFrame:
        return union_with_label(
            {run_id: ledger.read_run(run_id).agg(*metrics) for run_id in run_ids},
            "run_id",
        )

    ledgers = {
        "raw": warehouse.raw_shipments,
        "rejections": warehouse.shipment_rejections,
    }
    return union_with_label(
        {name: aggregate_by_run(ledger) for name, ledger in ledgers.items()}, "ledger"
    )
