"""Incremental upserts into the stored snapshots.

Each job publishes one new version, so a merge is atomic for readers. Only valid records,
deduplicated by key, are merged, so string length is the only check still needed. All input records
of a merge are stored in ledgers separate from those of the full loads.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhaul.audit.names import EXTRACT_SHIPMENTS, EXTRACT_TIERS, REPROCESS
from tallyhaul.concurrency import run_concurrently
from tallyhaul.operators.changes import upsert
from tallyhaul.operators.checks import max_lengths
from tallyhaul.operators.rules import REASON_COLUMN, rejected_rows
from tallyhaul.plans.report_stages import enrich_shipments, publish_spend
from tallyhaul.plans.shipment_stage import quarantine
from tallyhaul.plans.tier_stage import with_end_dates
from tallyhaul.plans.warehouse import Run, Source, get_last_full_load_run_id, opened
from tallyhaul.schemas import SHIPMENT_FIELDS, SHIPMENT_VALUE_FIELDS, TIER_KEY
from tallyhaul.shipping.constraints import SHIPMENT_MAX_LENGTHS
from tallyhaul.shipping.shipments import clean_shipments, repair_formats
from tallyhaul.shipping.tiers import TIER_MAX_LENGTHS, classify_tiers, tier_history
from tallyhaul.storage.scratch import materialize
from tallyhaul.storage.snapshot import Draft, Snapshot

_LINEAGE_COLUMNS = ("run_id", "load_order", "loaded_at")


def merge_refresh(
    run: Run,
    shipment_records: Source | None,
    tier_records: Source | None,
    reprocess: bool = False,
) -> None:
    """Merge the provided feeds, then rebuild the enriched table and the report.

    ``reprocess`` also merges the records recovered by ``reprocess_rejections``. No report is
    published if the shipments or the tier history are empty after the merge.
    """
    feeds = (upsert_shipments, shipment_records), (merge_tier_history, tier_records)
    merge_tasks = [
        partial(merge, run, records) for merge, records in feeds if records is not None
    ]
    if merge_tasks:
        run_concurrently(run.spark, *merge_tasks)
    if reprocess:
        reprocess_rejections(run)
    enrich_shipments(run)
    publish_spend(run)


def upsert_shipments(run: Run, records: Source) -> None:
    """Upsert the latest valid record per shipment ID and quarantine rejected records.

    Nothing is deleted: a cancelled or invalid record leaves the existing shipment unchanged.
    """
    table = run.warehouse.shipments
    with run.stage(EXTRACT_SHIPMENTS) as counts:
        incoming_df = opened(records).withColumnRenamed("loaded_at", "arrived_at")
        raw_batch = run.warehouse.shipment_merges.record(run.id, incoming_df)
        counts.rows_read = raw_batch.row_count
        raw_df = raw_batch.rows.withColumn("loaded_at", col("arrived_at"))
        changes_df = clean_shipments(raw_df).to(table.schema)
        merged_df = upsert(
            table.read(),
            changes_df,
            ["shipment_id"],
            SHIPMENT_VALUE_FIELDS,
            carry=_LINEAGE_COLUMNS,
        )
        draft, counts.rows_rejected = run_concurrently(
            run.spark,
            lambda: table.draft(merged_df),
            lambda: quarantine(run, raw_batch.rows),
        )
        counts.rows_written = _publish(run, table, draft, SHIPMENT_MAX_LENGTHS)


def merge_tier_history(run: Run, records: Source) -> None:
    """Upsert new, corrected and backdated tier records and recompute the validity intervals."""
    table = run.warehouse.tiers
    rejection_ledger = run.warehouse.tier_rejections
    with run.stage(EXTRACT_TIERS) as counts:
        raw_batch = run.warehouse.tier_merges.record(run.id, opened(records))
        counts.rows_read = raw_batch.row_count
        merged_df = upsert(
            table.read(),
            tier_history(raw_batch.rows),
            TIER_KEY,
            ["customer_name", "tier"],
        )
        draft, counts.rows_rejected = run_concurrently(
            run.spark,
            lambda: table.draft(with_end_dates(merged_df)),
            lambda: rejection_ledger.record(
                run.id, rejected_rows(classify_tiers(raw_batch.rows))
            ).row_count,
        )
        counts.rows_written = _publish(run, table, draft, TIER_MAX_LENGTHS)


def reprocess_rejections(run: Run) -> DataFrame:
    """Repair the run's quarantined records, then merge and return those that are now valid.

    A recovered record overwrites a shipment from an earlier run, but overwrites one from this run
    only if its ``load_order`` is higher. The current snapshot must have been published by this run,
    since a later run may hold newer data. The original values in the ledger are left unchanged.
    """
    table = run.warehouse.shipments
    if table.version().notes.get("run_id") != run.id:
        raise ValueError(f"The current shipments were not published by run {run.id}")
    with run.stage(REPROCESS) as counts:
        current_df = table.read()
        quarantined_df = run.warehouse.shipment_rejections.read_run(run.id).drop(
            REASON_COLUMN
        )
        counts.rows_read, recovered_df = run_concurrently(
            run.spark,
            quarantined_df.count,
            lambda: materialize(
                _recover_quarantined_records(quarantined_df, current_df)
            ),
        )
        unchanged_df = current_df.join(recovered_df, "shipment_id", "left_anti")
        merged_df = unchanged_df.withColumn("action", lit("unchanged")).unionByName(
            recovered_df
        )
        counts.rows_written = _publish(
            run, table, table.draft(merged_df), SHIPMENT_MAX_LENGTHS
        )
    return recovered_df.select(*SHIPMENT_FIELDS, "load_order", "action")


def _publish(
    run: Run, table: Snapshot, draft: Draft, length_limits: Mapping[str, int]
) -> int:
    run.publish(
        table,
        draft,
        [max_lengths(length_limits)],
        full_load=get_last_full_load_run_id(table),
    )
    return draft.row_count


def _recover_quarantined_records(
    quarantined_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    lineage_df = current_df.select(
        "shipment_id", struct("run_id", "load_order").alias("kept")
    )
    is_same_run = col("kept.run_id").eqNullSafe(col("run_id"))
    return (
        clean_shipments(repair_formats(quarantined_df))
        .join(lineage_df, "shipment_id", "left")
        .filter(~is_same_run | (col("load_order") > col("kept.load_order")))
        .withColumn("action", when(isnull("kept"), "inserted").otherwise("replaced"))
        .drop("kept")
    )
