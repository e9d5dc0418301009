"""The daily job: run both extracts concurrently, enrich the shipments and publish the report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyhaul.audit import names
from tallyhaul.concurrency import run_concurrently
from tallyhaul.plans.report_stages import enrich_shipments, publish_spend
from tallyhaul.plans.shipment_stage import ingest_shipment_pages
from tallyhaul.plans.tier_stage import ingest_tier_files
from tallyhaul.plans.warehouse import Run, RunSettings, Warehouse
from tallyhaul.shipping.spend import format_report
from tallyhaul.storage.snapshot import Snapshot

logger = logging.getLogger(__name__)

Stage = Callable[[Run], None]


def full_refresh(
    responses: DataFrame,
    tier_files: DataFrame,
    root: str,
    run_id: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Refresh the warehouse at ``root`` from JSON pages and CSV files; return the new report."""
    return refresh(
        Run(Warehouse(responses.sparkSession, root), run_id, settings),
        partial(ingest_shipment_pages, responses=responses),
        partial(ingest_tier_files, files=tier_files),
    )


def refresh(run: Run, extract_shipments: Stage, extract_tiers: Stage) -> DataFrame:
    """Run all four stages with the given extracts and return the published report.

    Reusing the ID of an incomplete run resumes it. A stage is skipped if it already succeeded in
    this run, the table version it published is still current, and its input tables have not
    changed since.
    """
    warehouse = run.warehouse
    finished_stages = warehouse.audit.finished_stages(run.id)

    def run_if_needed(
        name: str, stage: Stage, table: Snapshot, *inputs: Snapshot
    ) -> None:
        metadata = table.version().notes
        inputs_unchanged = metadata.get("inputs", []) == [
            source.version().number for source in inputs
        ]
        if (
            name in finished_stages
            and metadata.get("run_id") == run.id
            and inputs_unchanged
        ):
            logger.info("Skipping %s, which run %s has already finished", name, run.id)
        else:
            stage(run)

    run_concurrently(
        run.spark,
        partial(
            run_if_needed,
            names.EXTRACT_SHIPMENTS,
            extract_shipments,
            warehouse.shipments,
        ),
        partial(run_if_needed, names.EXTRACT_TIERS, extract_tiers, warehouse.tiers),
    )
    staged_tables = warehouse.shipments, warehouse.tiers
    run_if_needed(names.TRANSFORM, enrich_shipments, warehouse.enriched, *staged_tables)
    run_if_needed(
        names.LOAD_ANALYTICS, publish_spend, warehouse.report, warehouse.enriched
    )
    return format_report(warehouse.report.read())
