"""Replay historical loads using the current business rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tallyhaul.functions.periods import year_month
from tallyhaul.functions.totals import sum_counts, sum_money
from tallyhaul.ledgers.runs import get_latest_loads, list_runs, list_shared_runs
from tallyhaul.operators.changes import old_and_new_columns, diff_successive_snapshots
from tallyhaul.operators.rules import is_rejected
from tallyhaul.operators.skew import lookup_join
from tallyhaul.operators.temporal import as_of_join
from tallyhaul.schemas import SHIPMENT_FIELDS, SHIPMENT_VALUE_FIELDS, TIER_KEY
from tallyhaul.shipping.shipments import classify_shipments, clean_shipments
from tallyhaul.shipping.spend import REPORT_KEY, spend_report
from tallyhaul.shipping.tiers import UNKNOWN_TIER, tier_history
from tallyhaul.storage.scratch import materialize


def compute_run_accounting(ledger: DataFrame) -> DataFrame:
    """Recompute each run's read, rejected, superseded and written counts from its raw records."""
    runs = list_runs(ledger)
    is_valid = col("valid_id").isNotNull()
    run_metrics = (
        classify_shipments(get_latest_loads(ledger, runs))
        .groupBy("run_no", when(~is_rejected(), col("shipment_id")).alias("valid_id"))
        .agg(
            count("*").alias("copies"),
            max_by("shipping_cost", "load_order").alias("cost"),
        )
        .groupBy("run_no")
        .agg(
            sum_counts(when(~is_valid, col("copies"))).alias("rows_rejected"),
            sum_counts(when(is_valid, col("copies") - 1)).alias("rows_superseded"),
            count("valid_id").alias("rows_written"),
            sum_money(when(is_valid, col("cost"))).alias("total_spend"),
        )
    )
    load_metrics = runs.select(
        "run_no", "run_id", "loaded_at", "loads", "ledger_rows", "rows_read"
    )
    return load_metrics.join(run_metrics, "run_no").drop("run_no")


def diff_shipments(ledger: DataFrame) -> DataFrame:
    """Return the cleaned shipments added, removed or changed between consecutive runs."""
    runs = list_runs(ledger)
    snapshots = clean_shipments(get_latest_loads(ledger, runs), within=["run_no"])
    changes = diff_successive_snapshots(
        snapshots, ["shipment_id"], SHIPMENT_VALUE_FIELDS, "run_no"
    )
    return _join_later_runs(changes, runs).select(
        "run_id",
        "shipment_id",
        "change_type",
        *old_and_new_columns("shipping_cost", "cost"),
        *old_and_new_columns("status", "status"),
    )


def diff_tier_histories(ledger: DataFrame) -> DataFrame:
    """Return each run's tier history changes, flagging those dated before the previous run."""
    runs = list_runs(ledger)
    histories = tier_history(get_latest_loads(ledger, runs), within=["run_no"])
    changes = diff_successive_snapshots(
        histories, TIER_KEY, ["customer_name", "tier"], "run_no"
    )
    change_type = (
        when(col("old.tier") == col("new.tier"), "renamed")
        .when(col("old.tier") != col("new.tier"), "tier_changed")
        .otherwise(col("change_type"))
    )
    return _join_later_runs(changes, runs).select(
        "run_id",
        *TIER_KEY,
        change_type.alias("change_type"),
        *old_and_new_columns("tier", "tier"),
        (col("tier_updated_date") < to_date("previous_loaded_at")).alias("backdated"),
    )


def replay_reports(shipment_ledger: DataFrame, tier_ledger: DataFrame) -> DataFrame:
    """Rebuild the spend report for each run in both ledgers, using only that run's data."""
    shipment_runs, tier_runs = list_shared_runs(shipment_ledger, tier_ledger)
    shipments = clean_shipments(
        get_latest_loads(shipment_ledger, shipment_runs), within=["run_no"]
    )
    histories = materialize(_build_tier_histories(tier_ledger, tier_runs))
    tier_gate_passed = (
        col("count").eqNullSafe(col("rows_read")).alias("tier_gate_passed")
    )
    tier_counts = tier_runs.join(histories.groupBy("run_no").count(), "run_no", "left")
    reports = spend_report(shipments, histories, within=["run_no"])
    return reports.join(tier_counts, "run_no").select(
        "run_id", *reports.columns[1:], tier_gate_passed
    )


def attribute_report_changes(
    shipment_ledger: DataFrame, tier_ledger: DataFrame
) -> DataFrame:
    """Break down the changes in ``replay_reports`` metrics between consecutive runs by cause.

    A shipment is 'added', 'removed', 'repriced' within its tier and month, 'moved' to another tier
    or month by a customer or date change, or 'retiered' by a tier history change. Its old cost is
    subtracted from its old report row and its new cost is added to its new one, so the deltas sum
    to the total difference.
    """
    shipment_runs, tier_runs = list_shared_runs(shipment_ledger, tier_ledger)
    value_cols = ["customer_id", "shipment_date", "shipping_cost"]
    shipments = clean_shipments(
        get_latest_loads(shipment_ledger, shipment_runs), within=["run_no"]
    )
    enriched = as_of_join(
        materialize(shipments.select("run_no", "shipment_id", *value_cols)),
        _build_tier_histories(tier_ledger, tier_runs),
        ["run_no", "customer_id"],
        "shipment_date",
        "tier_updated_date",
    ).fillna(UNKNOWN_TIER, ["tier"])
    old, new = col("old"), col("new")

    def build_report_key(record: Column) -> Column:
        month = year_month(record["shipment_date"])
        return struct(record["tier"].alias("tier"), month.alias("year_month"))

    def build_delta(record: Column, sign: int) -> Column:
        spend = (record["shipping_cost"] * sign).alias("spend")
        return struct(
            build_report_key(record).alias("figure"),
            spend,
            lit(sign).alias("shipments"),
        )

    customer_changed, date_changed, cost_changed = (
        old[name] != new[name] for name in value_cols
    )
    cause = (
        when(col("change_type") != "changed", col("change_type"))
        .when(
            build_report_key(old) == build_report_key(new),
            when(cost_changed, "repriced"),
        )
        .when(customer_changed | date_changed, "moved")
        .otherwise("retiered")
    )
    changes = (
        diff_successive_snapshots(
            enriched, ["shipment_id"], [*value_cols, "tier"], "run_no"
        )
        .withColumn("cause", cause)
        .select(
            "run_no", "cause", inline(array(build_delta(old, -1), build_delta(new, 1)))
        )
        .dropna(subset=["cause", "spend"])
        .select("*", "figure.*")
        .groupBy("run_no", *REPORT_KEY, "cause")
        .agg(
            sum_money("spend").alias("spend_change"),
            sum_counts("shipments").alias("count_change"),
        )
    )
    return _join_later_runs(changes, shipment_runs).select(
        "run_id", *changes.columns[1:]
    )


def build_shipment_versions(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 row for each span of consecutive runs where a shipment is unchanged."""
    runs = list_runs(ledger)
    window = Window.partitionBy("shipment_id").orderBy("run_no")
    values = struct(*SHIPMENT_VALUE_FIELDS)
    is_consecutive = lag("run_no").over(window).eqNullSafe(col("run_no") - 1)
    is_unchanged = lag(values).over(window).eqNullSafe(values)
    versions = (
        clean_shipments(get_latest_loads(ledger, runs), within=["run_no"])
        .withColumn("opens", ~(is_consecutive & is_unchanged))
        .withColumn("version_no", count_if("opens").over(window).cast("int"))
        .groupBy(*SHIPMENT_FIELDS, "version_no")
        .agg(
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            count("*").alias("run_count"),
        )
    )
    starts = runs.select("run_no", "loaded_at").toDF("first_run", "valid_from")
    ends = runs.select("run_no", "next_loaded_at").toDF("last_run", "valid_to")
    with_validity = lookup_join(
        lookup_join(versions, starts, ["first_run"]), ends, ["last_run"]
    )
    return with_validity.select(
        *SHIPMENT_FIELDS, "version_no", "valid_from", "valid_to", "run_count"
    )


def _build_tier_histories(tier_ledger: DataFrame, runs: DataFrame) -> DataFrame:
    return tier_history(get_latest_loads(tier_ledger, runs), within=["run_no"]).drop(
        "customer_name"
    )


def _join_later_runs(changes: DataFrame, runs: DataFrame) -> DataFrame:
    later_runs = runs.filter(col("run_no") > 1).select(
        "run_no", "run_id", "previous_loaded_at"
    )
    return lookup_join(changes, later_runs, ["run_no"])
