"""Readers for the input tables of the named queries.

A ``data_dir`` is a directory that stores each table as ``<name>.parquet``. Alternatively,
``table:`` resolves names to the session's views and tables, and ``table:sales.`` to a database's.
``warehouse:ROOT`` resolves them to warehouse tables, opening only the ones requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhaul import schemas
from tallyhaul.plans.views import VIEWS
from tallyhaul.plans.warehouse import Warehouse

CATALOG_PREFIX = "table:"
WAREHOUSE_PREFIX = "warehouse:"

TABLE_SCHEMAS = {
    "shipment_feed": schemas.SHIPMENT_FEED,
    "tier_feed": schemas.TIER_FEED,
    "feed_responses": schemas.FEED_RESPONSES,
    "tier_files": schemas.TIER_FILES,
    "staged_shipments": schemas.STAGED_SHIPMENTS,
    "staged_tiers": schemas.STAGED_TIERS,
    "shipment_ledger": schemas.SHIPMENT_LEDGER,
    "tier_ledger": schemas.TIER_LEDGER,
    "job_runs": schemas.JOB_RUNS,
    "stage_runs": schemas.STAGE_RUNS,
    "stage_events": schemas.STAGE_EVENTS,
}


def is_catalog(data_dir: str) -> bool:
    """Return whether tables are resolved by name rather than by path."""
    return str(data_dir).startswith((CATALOG_PREFIX, WAREHOUSE_PREFIX))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if not is_catalog(data_dir):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(data_dir, name)
        )
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(data_dir.removeprefix(CATALOG_PREFIX) + name)
    elif name in VIEWS:
        df = VIEWS[name](Warehouse(spark, data_dir.removeprefix(WAREHOUSE_PREFIX)))
    else:
        raise ValueError(f"A warehouse does not keep {name}")
    return df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the typed shipments and tier history, the inputs to most reports."""
    return read_tables(spark, data_dir, "staged_shipments", "staged_tiers")
