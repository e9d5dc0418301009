"""Pipeline health reports built from the run and attempt tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from tallyhaul.audit.names import (
    EXTRACT_SHIPMENTS,
    EXTRACT_TIERS,
    FAILED,
    LOAD_ANALYTICS,
    RUNNING,
    STAGES,
    SUCCESS,
    TRANSFORM,
)
from tallyhaul.audit.trail import get_latest_attempts
from tallyhaul.functions.periods import seconds_between
from tallyhaul.operators.dedup import keep_last
from tallyhaul.operators.ordering import (
    PrecedingLastValue,
    PrecedingSum,
    add_running_aggregates,
)
from tallyhaul.operators.quantiles import compute_exact_quantiles
from tallyhaul.operators.skew import HotKeys, salted_join
from tallyhaul.schemas import ROW_COUNT_FIELDS
from tallyhaul.storage.scratch import materialize

_JOB_KEYS = ["job_name"]
_RUN_ORDER = ["started_at", "run_id"]


def run_audit(job_runs: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """Return the run status, attempt and retry counts and latest outcome per run and stage."""
    outcome = struct(
        col("status").alias("stage_status"), *ROW_COUNT_FIELDS, "error_message"
    )
    stages = stage_runs.groupBy("run_id", "stage_name").agg(
        count("*").alias("attempts"),
        F.sum("retry_count").alias("total_retries"),
        max_by(outcome, "stage_run_id").alias("latest"),
    )
    run_cols = "job_name", col("status").alias("run_status")
    return (
        stages.join(job_runs, "run_id")
        .select(
            "run_id", "stage_name", *run_cols, "attempts", "total_retries", "latest.*"
        )
        .orderBy("run_id", "stage_name")
    )


def compute_stage_reliability(job_runs: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """Compute failures, retries and the exact median and p95 duration per job and stage."""
    keys = ["job_name", "stage_name"]
    status = col("status")
    seconds = seconds_between(col("started_at"), col("finished_at"))
    duration = when((status == SUCCESS) & (seconds >= 0), seconds.cast("double"))
    with_duration = stage_runs.select(
        "stage_run_id",
        "run_id",
        "stage_name",
        status,
        "retry_count",
        duration.alias("took"),
    )
    with_job_name = salted_join(
        with_duration, job_runs.select("run_id", "job_name"), ["run_id"]
    )
    attempts = materialize(with_job_name.drop("stage_run_id", "run_id"))
    attempt_stats = attempts.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(status == FAILED).alias("failed_attempts"),
        count_if(status == RUNNING).alias("open_attempts"),
        F.sum("retry_count").alias("total_retries"),
        (count_if(status == FAILED) / count("*")).alias("failure_rate"),
    )
    duration_counts = attempts.dropna(subset="took").groupBy(*keys, "took").count()
    quantiles = compute_exact_quantiles(
        duration_counts, keys, "took", {"median_seconds": 50, "p95_seconds": 95}
    )
    return attempt_stats.join(quantiles.drop("count"), keys, "left")


def detect_volume_drops(job_runs: DataFrame, stage_runs: DataFrame) -> DataFrame:
    """Compare each run's extracted shipment count with that of the job's previous run.

    ``halt`` is true if the count dropped by half or more.
    """
    successful_extracts = stage_runs.filter(
        (col("stage_name") == EXTRACT_SHIPMENTS)
        & (col("status") == SUCCESS)
        & col("rows_written").isNotNull()
    )
    latest_extracts = keep_last(successful_extracts, ["run_id"], "stage_run_id").select(
        "run_id", "rows_written"
    )
    runs = job_runs.select(*_JOB_KEYS, *_RUN_ORDER).join(latest_extracts, "run_id")
    lag_aggs = {
        "previous_run_id": PrecedingLastValue(col("run_id")),
        "previous_rows": PrecedingLastValue(col("rows_written")),
    }
    should_halt = expr(
        "(previous_rows > 0 AND rows_written <= previous_rows DIV 2) IS TRUE"
    )
    with_previous = add_running_aggregates(
        runs, _JOB_KEYS, _RUN_ORDER, lag_aggs, HotKeys.find(job_runs, _JOB_KEYS)
    )
    return with_previous.select(
        "run_id", "job_name", "rows_written", *lag_aggs, should_halt.alias("halt")
    )


def find_inconsistent_runs(
    job_runs: DataFrame, stage_runs: DataFrame, stuck_hours: int = 24
) -> DataFrame:
    """Return one row per run and failed consistency check, with the check name in ``finding``."""
    status = col("status")

    def get_stage_value(stage: str, column: str) -> Column:
        return F.max(when(col("stage_name") == stage, col(column)))

    def get_row_count(stage: str, column: str) -> Column:
        return F.max(
            when((col("stage_name") == stage) & (status == SUCCESS), col(column))
        )

    def starts_before_upstream_ends(downstream: str, upstream: str) -> Column:
        return get_stage_value(downstream, "started_at") < get_stage_value(
            upstream, "finished_at"
        )

    row_counts = [
        get_row_count(EXTRACT_SHIPMENTS, "rows_written"),
        get_row_count(TRANSFORM, "rows_read"),
        get_row_count(TRANSFORM, "rows_written"),
        get_row_count(LOAD_ANALYTICS, "rows_read"),
    ]
    has_early_start = (
        starts_before_upstream_ends(TRANSFORM, EXTRACT_SHIPMENTS)
        | starts_before_upstream_ends(TRANSFORM, EXTRACT_TIERS)
        | starts_before_upstream_ends(LOAD_ANALYTICS, TRANSFORM)
    )
    stage_checks = (
        get_latest_attempts(stage_runs)
        .groupBy("run_id")
        .agg(
            bool_or(status == FAILED).alias("any_failed"),
            count_if(col("stage_name").isin(*STAGES)).alias("stages_seen"),
            has_early_start.alias("too_early"),
            (least(*row_counts) != greatest(*row_counts)).alias("counts_differ"),
        )
    )
    age_seconds = seconds_between(
        col("started_at"), job_runs.agg(F.max("started_at")).scalar()
    )
    findings = {
        "masked_failure": col("any_failed") & (status != FAILED),
        "stuck": (status == RUNNING) & (age_seconds > stuck_hours * 3600),
        "missing_stage": (status == SUCCESS)
        & ~col("stages_seen").eqNullSafe(len(STAGES)),
        "early_start": col("too_early"),
        "count_mismatch": col("counts_differ"),
    }
    return (
        job_runs.join(stage_checks, "run_id", "left")
        .withColumns(findings)
        .unpivot(["run_id", "job_name"], list(findings), "finding", "holds")
        .filter("holds")
        .select("run_id", "finding", "job_name")
    )


def failure_streaks(job_runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed runs and their time to recovery.

    Uses gaps and islands: the runs in a streak and the success that ends it have the same number
    of preceding successes, so that count serves as the grouping key.
    """
    is_failed = col("status") == FAILED
    finished_runs = job_runs.filter(col("status").isin(SUCCESS, FAILED))
    with_streak_id = add_running_aggregates(
        finished_runs,
        _JOB_KEYS,
        _RUN_ORDER,
        {"streak": PrecedingSum((~is_failed).cast("int"))},
    )
    outage_seconds = seconds_between(col("first.started_at"), col("recovered_at"))
    return (
        with_streak_id.groupBy("job_name", "streak")
        .agg(
            F.min(when(is_failed, struct(*_RUN_ORDER, "error_message"))).alias("first"),
            count_if(is_failed).alias("failed_runs"),
            F.max(when(~is_failed, col("finished_at"))).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
        .select(
            col("first.run_id").alias("first_run_id"),
            "job_name",
            "first.started_at",
            col("first.error_message").alias("first_error"),
            "failed_runs",
            "recovered_at",
            outage_seconds.cast("double").alias("outage_seconds"),
        )
    )
