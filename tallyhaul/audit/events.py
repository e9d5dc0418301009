"""Upsert new stage events into the stored attempt and run tables.

Events are ordered by ``event_id`` because timestamps are subject to clock skew. Only the first and
last event of each type can affect the result, so aggregations replace a full replay. The upserts
are therefore idempotent: duplicate or reapplied events have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when

from tallyhaul.audit.names import FAILED, LOAD_ANALYTICS, RUNNING, SUCCESS
from tallyhaul.schemas import ROW_COUNT_FIELDS


def is_start_event() -> Column:
    """Return a predicate matching events that start an attempt."""
    return col("status") == RUNNING


def is_end_event() -> Column:
    """Return a predicate matching events that end an attempt."""
    return col("status").isin(SUCCESS, FAILED)


def apply_to_attempts(stage_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Insert new attempts from start events and update each attempt from its latest end event."""
    start_cols = ["run_id", "stage_name", "started_at", "retry_count"]
    end_cols = ["finished_at", "status", *ROW_COUNT_FIELDS, "error_message"]
    updates = (
        _to_audit_rows(events)
        .groupBy("stage_run_id")
        .agg(
            _first_event(start_cols, is_start_event()).alias("start"),
            _last_event(end_cols, is_end_event()).alias("end"),
        )
    )
    stored = stage_runs.select(
        "stage_run_id",
        struct(*start_cols).alias("opened"),
        struct(*end_cols).alias("closed"),
    )
    return (
        stored.join(updates, "stage_run_id", "full")
        .withColumns(
            {"opened": coalesce("opened", "start"), "end": coalesce("end", "closed")}
        )
        .filter(col("opened").isNotNull())
        .select("stage_run_id", "opened.*", "end.*")
        .fillna({"status": RUNNING, "retry_count": 0})
        .select(*stage_runs.columns)
    )


def apply_to_runs(job_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert runs from stage events.

    A start event opens or reopens its run. A failure or the final stage's success closes it.
    """
    end_cols = ["finished_at", "status", "error_message"]
    is_run_end = (col("status") == FAILED) | (
        is_end_event() & (col("stage_name") == LOAD_ANALYTICS)
    )
    updates = (
        _to_audit_rows(events)
        .groupBy("run_id")
        .agg(
            _first_event(["started_at"], is_start_event()).alias("first_start"),
            _last_event(["job_name"], is_start_event()).alias("last_start"),
            _last_event(end_cols, is_start_event() | is_run_end).alias("last_word"),
        )
    )
    return (
        job_runs.join(updates, "run_id", "full")
        .select(
            "run_id",
            coalesce("last_start.job_name", "job_name").alias("job_name"),
            coalesce("started_at", "first_start.started_at").alias("started_at"),
            coalesce("last_word", struct(*end_cols)).alias("state"),
        )
        .filter(col("started_at").isNotNull())
        .select("run_id", "job_name", "started_at", "state.*")
    )


def _to_audit_rows(events: DataFrame) -> DataFrame:
    """Derive the audit tables' timestamp and error columns for each event."""
    return events.withColumns(
        {
            "started_at": col("event_at"),
            "finished_at": when(is_end_event(), col("event_at")),
            "error_message": when(col("status") == FAILED, col("error_message")),
        }
    )


def _first_event(columns: list[str], condition: Column) -> Column:
    return min_by(struct(*columns), when(condition, col("event_id")))


def _last_event(columns: list[str], condition: Column) -> Column:
    return max_by(struct(*columns), when(condition, col("event_id")))
