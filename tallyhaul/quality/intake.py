"""Ingestion outcomes of raw shipment records: kept, superseded, rejected, repaired or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    min_by,
    to_date,
    trim,
    when,
    xxhash64,
)

from tallyhaul.functions.periods import month_label, month_number, seconds_between
from tallyhaul.functions.text import blank_to_null, equals_ignore_case
from tallyhaul.functions.totals import sum_counts, sum_money
from tallyhaul.operators.dedup import top_n_per_group
from tallyhaul.operators.ordering import (
    GroupSum,
    PrecedingLastValue,
    add_running_aggregates,
)
from tallyhaul.operators.rules import (
    REASON_COLUMN,
    is_rejected,
    rejected_rows,
    filter_valid_rows,
)
from tallyhaul.operators.skew import HotKeys, salted_join
from tallyhaul.schemas import SHIPMENT_FIELDS, SHIPMENT_VALUE_FIELDS
from tallyhaul.shipping.shipments import (
    CANCELLED_SHIPMENT,
    classify_shipments,
    clean_shipments,
    get_rejected_shipments,
    get_valid_shipments,
)
from tallyhaul.storage.scratch import materialize


def count_outcomes_by_day(records: DataFrame) -> DataFrame:
    """Count kept, superseded and rejected records per load date, splitting rejections by reason.

    All valid records are first counted as superseded, then the counts are adjusted for the record
    kept for each id, so only ids and dates are shuffled.
    """
    classified = classify_shipments(records).withColumn(
        "load_date", to_date("loaded_at")
    )
    base_counts = classified.groupBy(
        "load_date", coalesce(REASON_COLUMN, lit("superseded"))
    ).count()
    adjustments = (
        filter_valid_rows(classified)
        .groupBy("shipment_id")
        .agg(max_by("load_date", "load_order").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("kept"), (-count("*")).alias("superseded"))
        .unpivot("load_date", ["kept", "superseded"], "outcome", "count")
    )
    daily_total = F.sum("record_count").over(Window.partitionBy("load_date"))
    return (
        adjustments.union(base_counts)
        .groupBy("load_date", "outcome")
        .agg(F.sum("count").alias("record_count"))
        .filter(col("record_count") > 0)
        .withColumn("share", col("record_count") / daily_total)
    )


def find_conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Find shipment ids with multiple valid records and list the fields that differ."""
    versions = (
        get_valid_shipments(records)
        .groupBy(*SHIPMENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("load_order").alias("first_seen"),
            F.max("load_order").alias("last_seen"),
        )
    )
    differing_fields = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in SHIPMENT_VALUE_FIELDS
    ]
    return (
        versions.groupBy("shipment_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
            min_by("shipping_cost", "first_seen").alias("first_cost"),
            max_by("shipping_cost", "last_seen").alias("last_cost"),
        )
        .filter(col("copies") > 1)
    )


def find_unapplied_cancellations(records: DataFrame) -> DataFrame:
    """Find shipments whose latest valid record was followed by an otherwise valid cancellation."""
    cancellations = (
        classify_shipments(
            records.filter(equals_ignore_case(trim("status"), "cancelled"))
        )
        .filter(col(REASON_COLUMN) == CANCELLED_SHIPMENT)
        .select("shipment_id", "load_order")
    )
    latest_valid = clean_shipments(records).select(
        "shipment_id",
        "customer_id",
        "shipping_cost",
        "shipment_date",
        col("load_order").alias("kept_load_order"),
    )
    return (
        salted_join(cancellations, latest_valid, ["shipment_id"])
        .filter(col("load_order") > col("kept_load_order"))
        .groupBy(*latest_valid.columns)
        .agg(F.min("load_order").alias("cancelled_load_order"))
    )


def rejection_recovery(records: DataFrame) -> DataFrame:
    """Summarize recovery outcomes and mean time to repair per rejection reason.

    A rejection is ``repaired`` if a valid record with the same id follows it, ``covered`` if valid
    records only precede it, and ``lost`` if there are none.
    """
    shipment_ids = records.select(blank_to_null("shipment_id").alias("shipment_id"))
    descending_sort_key = bitwise_not("load_order").alias("newest_first")
    timeline = add_running_aggregates(
        classify_shipments(records).select(
            "shipment_id", descending_sort_key, "loaded_at", REASON_COLUMN
        ),
        ["shipment_id"],
        ["newest_first"],
        {
            "repaired_at": PrecedingLastValue(when(~is_rejected(), col("loaded_at"))),
            "valid_records": GroupSum((~is_rejected()).cast("int")),
        },
        HotKeys.find(shipment_ids, ["shipment_id"]),
    )
    is_repaired = col("repaired_at").isNotNull()
    has_valid_record = col("valid_records") > 0
    repair_seconds = greatest(
        seconds_between(col("loaded_at"), col("repaired_at")), lit(0)
    )
    return (
        rejected_rows(timeline)
        .groupBy(REASON_COLUMN)
        .agg(
            count("*").alias("rejected"),
            count_if(is_repaired).alias("repaired"),
            count_if(~is_repaired & has_valid_record).alias("covered"),
            count_if(~has_valid_record).alias("lost"),
            (avg(when(is_repaired, repair_seconds)).cast("double") / 3600).alias(
                "mean_repair_hours"
            ),
        )
    )


def summarize_late_arrivals(records: DataFrame) -> DataFrame:
    """Summarize shipments and spend loaded after month end, and lag in days, per shipment month."""
    load_date = to_date("loaded_at")
    is_late = month_number(load_date) > month_number("shipment_date")
    lag_histogram = (
        clean_shipments(records)
        .groupBy(
            month_number("shipment_date").alias("month"),
            datediff(load_date, "shipment_date").alias("lag"),
        )
        .agg(
            count("*").alias("shipments"),
            count_if(is_late).alias("late"),
            F.sum(when(is_late, col("shipping_cost"))).alias("late_spend"),
        )
    )
    window = Window.partitionBy("month")
    running_count, total_count = (
        F.sum("shipments").over(w) for w in (window.orderBy("lag"), window)
    )
    return (
        lag_histogram.withColumn("in_tail", running_count * 100 >= total_count * 95)
        .groupBy(month_label(col("month")).alias("year_month"))
        .agg(
            sum_counts("shipments").alias("shipment_count"),
            sum_counts("late").alias("late_count"),
            sum_money("late_spend").alias("late_spend"),
            F.max("lag").alias("max_lag_days"),
            F.min(when(col("in_tail"), col("lag"))).alias("p95_lag_days"),
        )
    )


def sample_rejections(records: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rejections per reason, with the reason's total count as ``population``.

    Records are ranked by a seeded hash of ``load_order``, so the sample is deterministic.
    """
    rejected = materialize(get_rejected_shipments(records))
    sort_keys = [xxhash64("load_order", lit(seed)), "load_order"]
    reason_counts = rejected.groupBy(REASON_COLUMN).agg(count("*").alias("population"))
    return (
        top_n_per_group(rejected, [REASON_COLUMN], sort_keys, size, "draw_no")
        .join(reason_counts, REASON_COLUMN)
        .select("load_order", *SHIPMENT_FIELDS, REASON_COLUMN, "population")
    )
