"""Shipment extract stage: quarantine invalid records and overwrite the snapshot with the rest.

The three entry points differ only in their input: a service, recorded responses or raw records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhaul.audit.names import EXTRACT_SHIPMENTS
from tallyhaul.audit.trail import StageCounts
from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.periods import utc_now
from tallyhaul.operators.checks import CheckFailed, build_write_metrics
from tallyhaul.plans.warehouse import Run, Source, opened
from tallyhaul.shipping.constraints import shipment_checks, volume_drop_check
from tallyhaul.shipping.shipments import clean_shipments, get_rejected_shipments
from tallyhaul.sources.envelopes import parse_responses
from tallyhaul.sources.pages import FetchSummary, page_outcomes, extract_page_records
from tallyhaul.sources.service import LOOKAHEAD_PAGES, PaginatedService

# Pages are fetched in growing batches, one Spark job each, to limit rework after executor loss.
FIRST_LOT, _LARGEST_LOT = 4_096, 1_000_000


def ingest_shipment_service(run: Run, service: PaginatedService) -> None:
    """Load all pages from a service, failing if any is missing. All responses are stored first."""
    with run.stage(EXTRACT_SHIPMENTS) as counts:
        missing_page_count = _fetch_all_pages(run, service)
        records = _read_pages(
            run, run.warehouse.responses.read_run(run.id), counts, strict=True
        )
        if missing_page_count:
            raise CheckFailed(
                f"{missing_page_count} pages do not exist although later ones do"
            )
        _load_records(run, records, counts)


def ingest_shipment_pages(run: Run, responses: Source) -> None:
    """Load shipments from recorded responses or JSON files."""
    with run.stage(EXTRACT_SHIPMENTS) as counts:
        records = _read_pages(run, opened(responses), counts, run.settings.strict)
        _load_records(run, records, counts)


def ingest_shipment_records(run: Run, records: Source) -> None:
    """Load shipments from raw string records that already have a ``load_order``."""
    with run.stage(EXTRACT_SHIPMENTS) as counts:
        _load_records(run, opened(records), counts)


def write_shipment_ledgers(run: Run, records: DataFrame) -> None:
    """Write all records to the raw ledger and the rejected ones to the rejection ledger as well."""
    loaded_at = utc_now()
    quarantine(
        run,
        run.warehouse.raw_shipments.record(run.id, records, loaded_at).rows,
        loaded_at,
    )


def quarantine(run: Run, records: DataFrame, loaded_at: datetime | None = None) -> int:
    """Write the records that fail validation to the rejection ledger and return their count."""
    ledger = run.warehouse.shipment_rejections
    return ledger.record(run.id, get_rejected_shipments(records), loaded_at).row_count


def _fetch_all_pages(run: Run, service: PaginatedService) -> int:
    """Write all responses to the ledger; return the number of pages missing before the last one."""
    ledger = run.warehouse.responses
    loaded_at = utc_now()
    batches = []
    metrics = {"pages": count_if(col("attempt") == 1), "last": F.max("page_no")}
    requested = received = last_page = 0
    while received == last_page and requested - last_page < LOOKAHEAD_PAGES:
        pages = range(
            requested + 1, requested + 1 + min(8 * requested or FIRST_LOT, _LARGEST_LOT)
        )
        responses = service.ask(run.spark, pages, run.settings.retry)
        batches.append(ledger.draft(run.id, responses, loaded_at, **metrics))
        batch_metrics = batches[-1].metrics
        requested = pages[-1]
        received = received + batch_metrics["pages"]
        last_page = batch_metrics["last"] or last_page
    ledger.commit(run.id, batches)
    return last_page - received


def _read_pages(
    run: Run, responses: DataFrame, counts: StageCounts, strict: bool
) -> DataFrame:
    parsed_df = parse_responses(responses)
    outcomes_df = page_outcomes(parsed_df, run.settings.retry)
    outcomes_batch = run.warehouse.page_outcomes.record(
        run.id, outcomes_df, **FetchSummary.metrics()
    )
    summary = FetchSummary(**outcomes_batch.metrics)
    counts.retry_count = summary.retry_count
    summary.report(strict, outcomes_batch.folders[0])
    return extract_page_records(
        parsed_df, outcomes_batch.rows, outcomes_batch.row_count
    )


def _load_records(run: Run, records: DataFrame, counts: StageCounts) -> None:
    table = run.warehouse.shipments
    checks = shipment_checks()
    loaded_at = utc_now()
    raw_batch = run.warehouse.raw_shipments.record(run.id, records, loaded_at)
    counts.rows_read = raw_batch.row_count
    counts.rows_rejected, draft = run_concurrently(
        run.spark,
        lambda: quarantine(run, raw_batch.rows, loaded_at),
        lambda: table.draft(
            clean_shipments(raw_batch.rows), **build_write_metrics(checks)
        ),
    )
    if not draft.row_count:
        raise CheckFailed("No valid shipments remain after validation", draft.rows)
    if run.settings.halt_on_volume_drop:
        checks.append(volume_drop_check(table.read().count()))
    run.publish(table, draft, checks)
    counts.rows_written = draft.row_count
