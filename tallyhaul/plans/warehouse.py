"""Warehouse table definitions and the context for a pipeline run."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhaul import schemas
from tallyhaul.audit.trail import AuditTrail, StageCounts
from tallyhaul.operators.checks import Check, enforce_checks
from tallyhaul.shipping.tiers import FILE_VALIDATION_SCHEMA
from tallyhaul.sources.pages import PAGE_OUTCOMES
from tallyhaul.sources.service import RetryPolicy
from tallyhaul.storage.ledger import Ledger
from tallyhaul.storage.snapshot import Draft, Snapshot

# Each shipment stores its source run ID and load order for lineage. ``action`` holds the row's
# outcome in the latest merge and is null after a full load.
_SHIPMENTS_SCHEMA = f"{schemas.ORDERED_SHIPMENTS}, run_id string, loaded_at timestamp_ntz, action string"
_TIERS_SCHEMA = f"{schemas.STAGED_TIERS}, effective_to date, action string"
_REPORT_SCHEMA = f"{schemas.SPEND_REPORT}, calculated_at timestamp_ntz"
_MERGED_RECORDS_SCHEMA = f"{schemas.SHIPMENT_RECORDS}, arrived_at timestamp_ntz"

# A DataFrame or a loader function. Loaders run inside the stage so that read failures are audited.
Source = DataFrame | Callable[[], DataFrame]


def opened(source: Source) -> DataFrame:
    """Resolve a source to a DataFrame, calling it if it is a loader function."""
    return source() if callable(source) else source


def get_last_full_load_run_id(table: Snapshot) -> str | None:
    """Return the run ID of a staging table's last full load, ignoring any later merges."""
    metadata = table.version().notes
    return metadata.get("full_load", metadata.get("run_id"))


class Warehouse:
    """Ledgers, snapshots and the audit trail under one root folder.

    The raw ledgers hold full copies of their sources. Incremental merge feeds use separate ledgers.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark

        def make_ledger(name: str, schema: str) -> Ledger:
            return Ledger(spark, f"{root}/raw/{name}", schema)

        def make_snapshot(name: str, schema: str, *sort_by: str) -> Snapshot:
            return Snapshot(spark, f"{root}/{name}", schema, sort_by)

        self.responses = make_ledger("feed_responses", schemas.FEED_RESPONSES)
        self.page_outcomes = make_ledger("page_outcomes", PAGE_OUTCOMES)
        self.raw_shipments = make_ledger("shipments", schemas.SHIPMENT_RECORDS)
        self.shipment_rejections = make_ledger(
            "shipment_rejections", schemas.SHIPMENT_REJECTIONS
        )
        self.file_verdicts = make_ledger("file_verdicts", FILE_VALIDATION_SCHEMA)
        self.raw_tiers = make_ledger("tiers", schemas.TIER_RECORDS)
        self.tier_rejections = make_ledger("tier_rejections", schemas.TIER_REJECTIONS)
        self.shipment_merges = make_ledger("shipment_merges", _MERGED_RECORDS_SCHEMA)
        self.tier_merges = make_ledger("tier_merges", schemas.TIER_FEED)

        self.shipments = make_snapshot(
            "staging/shipments", _SHIPMENTS_SCHEMA, "shipment_id"
        )
        self.tiers = make_snapshot("staging/tiers", _TIERS_SCHEMA, *schemas.TIER_KEY)
        self.enriched = make_snapshot(
            "staging/enriched_shipments", schemas.ENRICHED_SHIPMENTS
        )
        self.report = make_snapshot(
            "analytics/spend_report", _REPORT_SCHEMA, "year_month", "tier"
        )

        self.audit = AuditTrail(spark, f"{root}/ops/stage_events")

    def unused_folders(self, kept_versions: int = 1) -> Iterator[str]:
        """Return the folders not referenced by any retained table version, without deleting them."""
        tables = (
            table
            for table in vars(self).values()
            if isinstance(table, Ledger | Snapshot)
        )
        return (
            folder for table in tables for folder in table.unused_folders(kept_versions)
        )


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run.

    ``strict`` fails an extract on any unusable page or rejected file instead of logging it and
    continuing; a load from the service always fails on a missing page. ``halt_on_volume_drop``
    rejects a shipment load with at most half the published row count. ``waived_checks`` lists the
    table checks to skip, such as 'width'.
    """

    job_name: str = "spend_refresh"
    strict: bool = False
    halt_on_volume_drop: bool = False
    retry: RetryPolicy = RetryPolicy()
    waived_checks: Sequence[str] = ()


class Run:
    """Context shared by the stages of one run. A run ID is generated if none is given."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        settings: RunSettings = RunSettings(),
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.id = run_id or str(uuid4())
        self.settings = settings

    def stage(self, name: str) -> AbstractContextManager[StageCounts]:
        """Return a context manager that records one stage attempt in the audit trail."""
        return self.warehouse.audit.stage(self.id, self.settings.job_name, name)

    def publish(
        self, table: Snapshot, draft: Draft, checks: Sequence[Check], **notes: Any
    ) -> None:
        """Commit a draft if it passes all non-waived checks; otherwise raise ``CheckFailed``."""
        enabled_checks = [
            check for check in checks if check.name not in self.settings.waived_checks
        ]
        enforce_checks(draft.rows, enabled_checks, table.path, **draft.metrics)
        table.commit(draft, run_id=self.id, **notes)
