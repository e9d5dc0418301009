"""Run metadata for a ledger. A retried run may have loaded twice; its latest load takes precedence.

A runs table has one row per run, so it grows with the number of runs, not with data volume.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.totals import sum_counts
from tallyhaul.operators.ordering import (
    PrecedingSum,
    PrecedingSketchUnion,
    add_global_running_aggregates,
)
from tallyhaul.operators.skew import lookup_join
from tallyhaul.schemas import SHIPMENT_FIELDS
from tallyhaul.storage.scratch import materialize, materialize_with_metrics

# An HLL sketch with 2**16 registers takes 32 KiB and has a standard error of 0.4%.
_SKETCH_BITS = 16
_SKETCHES_PER_TASK = 2_000


def list_runs(ledger: DataFrame) -> DataFrame:
    """Materialize one row per run, with a 1-based ``run_no`` ordered by latest load time."""
    return materialize(
        ledger.groupBy("run_id", "loaded_at")
        .count()
        .groupBy("run_id")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            count("*").alias("loads"),
            sum_counts("count").alias("ledger_rows"),
            max_by("count", "loaded_at").alias("rows_read"),
        )
        .withColumn("run_no", row_number().over(_run_order_window()))
        .withColumn("previous_loaded_at", lag("loaded_at").over(_run_order_window()))
        .withColumn("next_loaded_at", lead("loaded_at").over(_run_order_window()))
    )


def get_latest_loads(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records of each run's latest load, with its ``run_no``."""
    join_keys = ["run_id", "loaded_at"]
    return lookup_join(ledger, runs.select(*join_keys, "run_no"), join_keys).drop(
        "loaded_at"
    )


def get_latest_run_rows(ledger: DataFrame) -> DataFrame:
    """Return all rows of the most recently loaded run."""
    load_times = ledger.groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
    latest_run = load_times.agg(F.max(struct("loaded_at", "run_id"))["run_id"])
    return ledger.filter(col("run_id") == latest_run.scalar())


def summarize_by_run_status(ledger: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count runs, loads and rows by ``run_status``. Runs with no audit record are 'unaudited'."""
    loads = ledger.groupBy("run_id", "loaded_at").count()
    return (
        loads.join(job_runs, "run_id", "left")
        .groupBy(coalesce("status", lit("unaudited")).alias("run_status"))
        .agg(
            count_distinct("run_id").alias("run_count"),
            count("*").alias("load_count"),
            sum_counts("count").alias("row_count"),
        )
    )


def estimate_growth(ledger: DataFrame) -> DataFrame:
    """Count rows and estimate distinct shipment records, per run and cumulatively."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*SHIPMENT_FIELDS, *map(isnull, SHIPMENT_FIELDS))
    runs, metrics = materialize_with_metrics(
        ledger.groupBy("run_id").agg(
            F.max("loaded_at").alias("loaded_at"),
            count("*").alias("row_count"),
            hll_sketch_agg(row_hash, _SKETCH_BITS).alias("sketch"),
        ),
        runs=count("*"),
    )
    row_sum = PrecedingSum(col("row_count"))
    sketch_union = PrecedingSketchUnion(col("sketch"))
    aggregates = {"rows_before": row_sum, "sketch_before": sketch_union}
    num_blocks = math.ceil(metrics["runs"] / _SKETCHES_PER_TASK)
    cumulative_sketch = sketch_union.combine(col("sketch"), col("sketch_before"))
    return add_global_running_aggregates(
        runs, ["loaded_at", "run_id"], aggregates, num_blocks
    ).select(
        "run_id",
        "row_count",
        (col("rows_before") + col("row_count")).alias("cumulative_rows"),
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_distinct_estimate"),
    )


def list_shared_runs(
    shipment_ledger: DataFrame, tier_ledger: DataFrame
) -> list[DataFrame]:
    """Return each ledger's ``list_runs``, limited to runs in both and numbered by shipment load."""
    tasks = (partial(list_runs, ledger) for ledger in (shipment_ledger, tier_ledger))
    shipment_runs, tier_runs = run_concurrently(tier_ledger.sparkSession, *tasks)
    shared_runs = shipment_runs.join(tier_runs, "run_id", "left_semi")
    numbered = materialize(
        shared_runs.withColumn("run_no", row_number().over(_run_order_window()))
    )
    return [
        numbered,
        tier_runs.drop("run_no").join(numbered.select("run_id", "run_no"), "run_id"),
    ]


def _run_order_window() -> WindowSpec:
    return Window.orderBy("loaded_at", "run_id")
