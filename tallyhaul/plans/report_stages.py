"""Enrichment and aggregation stages that build the report from the current snapshots."""

from __future__ import annotations

import logging

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tallyhaul.audit.names import LOAD_ANALYTICS, TRANSFORM
from tallyhaul.audit.trail import StageCounts
from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.periods import timestamp_literal, utc_now
from tallyhaul.operators.checks import CheckFailed, build_write_metrics
from tallyhaul.plans.warehouse import Run
from tallyhaul.shipping.constraints import enriched_checks, report_checks
from tallyhaul.shipping.spend import enrich, report_of_enriched
from tallyhaul.shipping.tiers import UNKNOWN_TIER
from tallyhaul.storage.snapshot import Draft

logger = logging.getLogger(__name__)


def enrich_shipments(run: Run) -> None:
    """Publish the current shipments with the tier and customer name as of the shipment date."""
    warehouse = run.warehouse
    with run.stage(TRANSFORM) as counts:
        input_versions = _get_staged_versions(run)
        shipments_df = warehouse.shipments.read(input_versions[0])
        history_df = warehouse.tiers.read(input_versions[1])
        counts.rows_read, is_history_empty, enriched_df = run_concurrently(
            run.spark,
            shipments_df.count,
            history_df.isEmpty,
            lambda: enrich(shipments_df, history_df),
        )
        counts.rows_rejected = 0
        if not counts.rows_read:
            raise CheckFailed("There are no shipments to enrich")
        if is_history_empty:
            raise CheckFailed("There is no tier history to enrich shipments with")
        checks = enriched_checks(counts.rows_read)
        is_unknown_tier = col("tier") == UNKNOWN_TIER
        metrics = {**build_write_metrics(checks), "unknown": count_if(is_unknown_tier)}
        draft = warehouse.enriched.draft(enriched_df, **metrics)
        if unknown_count := draft.metrics["unknown"]:
            logger.warning(
                "%d shipments have no tier in force and count as %s",
                unknown_count,
                UNKNOWN_TIER,
            )
        run.publish(warehouse.enriched, draft, checks, inputs=input_versions)
        counts.rows_written = draft.row_count


def publish_spend(run: Run) -> None:
    """Aggregate the enriched shipments and publish the report, completing the run on success.

    Fails if the enriched table predates the latest load or merge, since a report built from stale
    data would revert that change.
    """
    warehouse = run.warehouse
    with run.stage(LOAD_ANALYTICS) as counts:
        enriched_version = warehouse.enriched.version()
        staged_versions = _get_staged_versions(run)
        if enriched_version.notes.get("inputs", staged_versions) != staged_versions:
            raise CheckFailed(
                "Shipments or tiers have changed since they were enriched"
            )
        draft = _write_report_draft(
            run, warehouse.enriched.read(enriched_version.number), counts
        )
        if not (counts.rows_read and draft.row_count):
            raise CheckFailed(
                "There are no enriched shipments to report on", draft.rows
            )
        checks = report_checks(counts.rows_read)
        run.publish(warehouse.report, draft, checks, inputs=[enriched_version.number])
        counts.rows_written = draft.row_count


def _get_staged_versions(run: Run) -> list[int]:
    return [
        table.version().number
        for table in (run.warehouse.shipments, run.warehouse.tiers)
    ]


def _write_report_draft(run: Run, enriched_df: DataFrame, counts: StageCounts) -> Draft:
    def count_input_rows() -> None:
        counts.rows_read, counts.rows_rejected = enriched_df.count(), 0

    report_df = report_of_enriched(enriched_df).withColumn(
        "calculated_at", timestamp_literal(utc_now())
    )
    try:
        return run_concurrently(
            run.spark, lambda: run.warehouse.report.draft(report_df), count_input_rows
        )[0]
    except SparkRuntimeException as error:
        # The overflow check on totals is the only check that runs during query execution.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise CheckFailed(error.getMessageParameters()["errorMessage"]) from error
