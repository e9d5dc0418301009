"""Parse CSV into numbered records of string fields. The header is row 1, so data starts at 2."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, posexplode, transform

from tallyhaul.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from tallyhaul.functions.parsing import evaluate_once


def parse_csv_documents(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``files.content`` into rows of ``file_id``, ``source_row_number`` and ``fields``.

    Columns are resolved from each file's own header. Missing columns and short records yield null,
    and extra columns are ignored. Values may contain line breaks.
    """
    header = transform(split_csv_fields(get("records", 0)), unquoted)
    field_positions = [
        array_position("header", name).cast("int").alias(name) for name in fields
    ]
    values = [unquoted(get("values", col(name) - 1)).alias(name) for name in fields]
    return (
        files.select(
            "file_id", evaluate_once(records=split_csv_records(col("content")))
        )
        .withColumn("header", header)
        .select("file_id", "records", *field_positions)
        .select("file_id", *fields, posexplode("records"))
        .filter(col("pos") > 0)
        .withColumn("values", split_csv_fields(col("col")))
        .select(
            "file_id",
            (col("pos") + 1).cast("bigint").alias("source_row_number"),
            *values,
        )
    )
