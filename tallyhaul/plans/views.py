"""Views over the warehouse tables, used by SQL and the named queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhaul.ledgers.runs import get_latest_run_rows
from tallyhaul.plans.warehouse import Warehouse, get_last_full_load_run_id
from tallyhaul.shipping.tiers import is_accepted

_MAX_ROWS_PER_FILE = 2**31


def _read_tier_feed(warehouse: Warehouse) -> DataFrame:
    run_id = get_last_full_load_run_id(warehouse.tiers)
    ledgers = warehouse.raw_tiers, warehouse.file_verdicts
    return _combine_accepted_files(*(ledger.read_run(run_id) for ledger in ledgers))


# The shipment and tier feed views read the latest published full loads.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "spend_report": lambda w: w.report.read(),
    "enriched_shipments": lambda w: w.enriched.read(),
    "staged_shipments": lambda w: w.shipments.read(),
    "staged_tiers": lambda w: w.tiers.read(),
    "shipment_ledger": lambda w: w.raw_shipments.read(),
    "tier_ledger": lambda w: _combine_accepted_files(
        w.raw_tiers.read(), w.file_verdicts.read()
    ),
    "response_ledger": lambda w: w.responses.read(),
    "shipment_feed": lambda w: w.raw_shipments.read_run(
        get_last_full_load_run_id(w.shipments)
    ),
    "tier_feed": _read_tier_feed,
    "feed_responses": lambda w: get_latest_run_rows(w.responses.read()),
    "shipment_merges": lambda w: w.shipment_merges.read(),
    "tier_merges": lambda w: w.tier_merges.read(),
    "shipment_rejections": lambda w: w.shipment_rejections.read(),
    "tier_rejections": lambda w: w.tier_rejections.read(),
    "page_outcomes": lambda w: w.page_outcomes.read(),
    "file_verdicts": lambda w: w.file_verdicts.read(),
    "tier_records": lambda w: w.raw_tiers.read(),
    "job_runs": lambda w: w.audit.job_runs(),
    "stage_runs": lambda w: w.audit.stage_runs(),
    "stage_events": lambda w: w.audit.events(),
}


def create_views(warehouse: Warehouse, view_names: Iterable[str] = VIEWS) -> None:
    """Register the current state of the given tables (all by default) as temp views."""
    for name in view_names:
        VIEWS[name](warehouse).createOrReplaceTempView(name)


def _combine_accepted_files(records: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Filter to accepted files and renumber rows so each key's highest-priority row sorts first.

    Deduplication keeps the first record within an export, but later files take precedence over
    earlier ones. Each file therefore gets lower row numbers than the previous file.
    """
    row_number = col("source_row_number") - (col("file_id") - 1) * _MAX_ROWS_PER_FILE
    accepted_df = records.join(
        validation_df.filter(is_accepted()), ["run_id", "file_id"], "left_semi"
    )
    return accepted_df.withColumn("source_row_number", row_number).drop("file_id")
