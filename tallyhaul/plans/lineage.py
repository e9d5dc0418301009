"""Row-level lineage from the spend report back to its source page elements and CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from tallyhaul.concurrency import run_concurrently
from tallyhaul.functions.periods import year_month
from tallyhaul.operators.temporal import as_of_join
from tallyhaul.schemas import TIER_KEY
from tallyhaul.shipping import tiers
from tallyhaul.shipping.shipments import get_valid_shipments
from tallyhaul.sources.pages import read_records
from tallyhaul.storage.scratch import materialize

_PAGE_LINEAGE_COLUMNS = ("page_no", "attempt", "element_no")
_FILE_LINEAGE_COLUMNS = ("file_id", "source_row_number")


def build_spend_lineage(responses: DataFrame, tier_files: DataFrame) -> DataFrame:
    """Return each shipment a refresh would count, with its tier, month, and page and file lineage.

    ``superseded_copies`` counts the other valid records with the same shipment id. The tier's date,
    file and row number are null if and only if the tier is 'Unknown'.
    """
    shipments, history = run_concurrently(
        responses.sparkSession,
        lambda: _get_shipments_with_lineage(responses),
        lambda: _get_tiers_with_lineage(tier_files),
    )
    return as_of_join(
        shipments, history, ["customer_id"], "shipment_date", "since"
    ).select(
        "shipment_id",
        "shipping_cost",
        coalesce("tier", lit(tiers.UNKNOWN_TIER)).alias("tier"),
        year_month("shipment_date").alias("year_month"),
        *_PAGE_LINEAGE_COLUMNS,
        "superseded_copies",
        "tier_updated_date",
        *_FILE_LINEAGE_COLUMNS,
    )


def _get_shipments_with_lineage(responses: DataFrame) -> DataFrame:
    record = struct(
        "customer_id", "shipping_cost", "shipment_date", *_PAGE_LINEAGE_COLUMNS
    )
    return materialize(
        get_valid_shipments(read_records(responses))
        .withColumn("element_no", col("position").cast("bigint"))
        .groupBy("shipment_id")
        .agg(max_by(record, "load_order").alias("kept"), count("*").alias("copies"))
        .selectExpr("shipment_id", "kept.*", "copies - 1 AS superseded_copies")
    )


def _get_tiers_with_lineage(files: DataFrame) -> DataFrame:
    records = tiers.parse_file_records(files)
    history = tiers.build_history_from_files(
        records, materialize(tiers.validate_files(files, records))
    )
    effective_from = col("tier_updated_date").alias("since")
    return history.select(*TIER_KEY, "tier", *_FILE_LINEAGE_COLUMNS, effective_from)
