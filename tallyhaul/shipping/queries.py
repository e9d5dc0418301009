"""Queries that apply the business rules to the raw tables in a data directory."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators.rules import rejected_rows
from tallyhaul.schemas import SHIPMENT_FIELDS, SHIPMENT_REJECTIONS, TIER_REJECTIONS
from tallyhaul.shipping import shipments, tiers
from tallyhaul.shipping.spend import spend_report
from tallyhaul.sources.tables import read_table
from tallyhaul.storage.ledger import Ledger
from tallyhaul.storage.scratch import create_temp_folder


def spend_by_tier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend from raw records, by customer tier as of the shipment date."""
    return spend_report(
        dedup_shipments(spark, data_dir), valid_tier_history(spark, data_dir)
    )


def classify_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and parse each raw shipment record and tag it with the first rule it fails."""
    records = read_table(spark, data_dir, "shipment_feed")
    return shipments.classify_shipments(records.drop("loaded_at"))


def dedup_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each shipment ID."""
    records = read_table(spark, data_dir, "shipment_feed")
    return shipments.clean_shipments(records).select(*SHIPMENT_FIELDS)


def shipment_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected shipment records under a run ID and return them in source order."""
    ledger = Ledger(spark, create_temp_folder(spark), SHIPMENT_REJECTIONS)
    run_id = str(uuid4())
    records = read_table(spark, data_dir, "shipment_feed")
    ledger.record(run_id, shipments.get_rejected_shipments(records))
    return shipments.build_rejection_report(ledger.read_run(run_id))


def classify_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each tier record and add the code and message of the first rule it fails."""
    return tiers.classify_tiers(read_table(spark, data_dir, "tier_feed"))


def tier_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected tier records under a run ID and return them in source order."""
    ledger = Ledger(spark, create_temp_folder(spark), TIER_REJECTIONS)
    run_id = str(uuid4())
    rejected = rejected_rows(classify_tiers(spark, data_dir))
    ledger.record(run_id, rejected)
    return (
        ledger.read_run(run_id).select(*rejected.columns).orderBy("source_row_number")
    )


def valid_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed tier history from the records that pass validation."""
    return tiers.tier_history(read_table(spark, data_dir, "tier_feed"))


def tier_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome and first error for each delivered tier file."""
    return tiers.validate_files(read_table(spark, data_dir, "tier_files")).drop(
        "file_name"
    )
