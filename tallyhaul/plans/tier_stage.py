"""Tier extract stage: each batch is accepted or rejected as a whole.

A missing tier change would silently attribute spend to the wrong tier, so one invalid record fails
the entire batch. The ledgers are written first so that rejected batches can be inspected.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tallyhaul.audit.names import EXTRACT_TIERS
from tallyhaul.audit.trail import StageCounts
from tallyhaul.functions.periods import utc_now
from tallyhaul.operators.checks import CheckFailed, build_write_metrics
from tallyhaul.operators.rules import rejected_rows
from tallyhaul.operators.temporal import build_validity_intervals
from tallyhaul.plans.warehouse import Run, Source, opened
from tallyhaul.schemas import TIER_FIELDS
from tallyhaul.shipping import tiers
from tallyhaul.shipping.constraints import tier_checks
from tallyhaul.sources.csv_export import read_csv_export
from tallyhaul.sources.csv_files import parse_csv_documents
from tallyhaul.storage.snapshot import Draft

logger = logging.getLogger(__name__)

EMPTY_BATCH_MESSAGE = "Customer tier CSV is empty"
VALUE_TOO_LONG_MESSAGE = "A value is too long for its column"


def ingest_tier_files(run: Run, files: Source) -> None:
    """Overwrite the tier history with the CSV files that pass validation, one batch per file."""
    with run.stage(EXTRACT_TIERS) as counts:
        files = opened(files)
        raw_batch, validation = _write_tier_ledgers(
            run, files, parse_csv_documents(files, TIER_FIELDS), counts
        )
        if rejected_file_count := validation.metrics["refused"]:
            first_error = "{first_reason} in {first_file}".format_map(
                validation.metrics
            )
            warning = "%d tier files are refused, each listed with its reason in %s; first: %s"
            logger.warning(
                warning, rejected_file_count, validation.folders[0], first_error
            )
            if run.settings.strict:
                raise CheckFailed(first_error)
        _publish(
            run,
            tiers.build_history_from_files(
                raw_batch.rows, validation.rows, rejected_file_count
            ),
            counts,
        )


def ingest_tier_export(run: Run, records: Source) -> None:
    """Overwrite the tier history with one batch of numbered string records, if all are valid."""
    with run.stage(EXTRACT_TIERS) as counts:
        file_df = run.spark.range(1, 2, 1, 1).selectExpr(
            "id AS file_id", "'export' AS file_name"
        )
        raw_batch, validation = _write_tier_ledgers(
            run, file_df, opened(records).withColumn("file_id", lit(1)), counts
        )
        if validation.metrics["refused"]:
            raise CheckFailed(validation.metrics["first_reason"])
        _publish(run, tiers.cast_tier_dates(raw_batch.rows), counts)


def ingest_tier_csv(run: Run, path: str) -> None:
    """Run ``ingest_tier_export`` on the CSV export at ``path`` (one or more files of any size)."""
    ingest_tier_export(run, partial(read_csv_export, run.spark, path, TIER_FIELDS))


def with_end_dates(history_df: DataFrame) -> DataFrame:
    """Add an exclusive ``effective_to`` date to each history row, as in the stored table."""
    intervals_df = build_validity_intervals(
        history_df, ["customer_id"], "tier_updated_date"
    )
    return intervals_df.withColumnRenamed("effective_from", "tier_updated_date")


def _write_tier_ledgers(
    run: Run, files: DataFrame, records: DataFrame, counts: StageCounts
) -> tuple[Draft, Draft]:
    """Write the raw, rejection and file validation ledgers; return the raw and validation drafts."""
    warehouse, loaded_at = run.warehouse, utc_now()
    raw_batch = warehouse.raw_tiers.record(run.id, tiers.trim_tiers(records), loaded_at)
    rejected_df = rejected_rows(
        tiers.classify_trimmed(raw_batch.rows, within=["file_id"])
    )
    rejected_batch = warehouse.tier_rejections.record(run.id, rejected_df, loaded_at)
    counts.rows_read, counts.rows_rejected = (
        raw_batch.row_count,
        rejected_batch.row_count,
    )

    skip_length_check = "width" in run.settings.waived_checks
    fallback_reason = when(col("outcome") == "empty", EMPTY_BATCH_MESSAGE).otherwise(
        VALUE_TOO_LONG_MESSAGE
    )
    rejected_file_id = when(~tiers.is_accepted(), col("file_id"))
    return raw_batch, warehouse.file_verdicts.record(
        run.id,
        tiers.file_verdicts(
            files, raw_batch.rows, rejected_batch.rows, skip_length_check
        ),
        loaded_at,
        refused=count(rejected_file_id),
        first_file=min_by("file_name", rejected_file_id),
        first_reason=min_by(coalesce("first_error", fallback_reason), rejected_file_id),
    )


def _publish(run: Run, history_df: DataFrame, counts: StageCounts) -> None:
    table, checks = run.warehouse.tiers, tier_checks()
    draft = table.draft(with_end_dates(history_df), **build_write_metrics(checks))
    if not draft.row_count:
        raise CheckFailed("No tier file was accepted", draft.rows)
    run.publish(table, draft, checks)
    counts.rows_written = draft.row_count
