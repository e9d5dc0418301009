"""Strict parsing of string columns.

Spark's casts accept ``1.005``, ``1e2`` or ``2024-1-5``. Such values indicate a data quality issue
in the feed that should be reported, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, when

# Anchored with \z because $ also matches before a final line break.
AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_decimal(text: Column) -> Column:
    """A plainly written amount with at most two decimals that fits decimal(10,2), else null."""
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(10,2)"))


def strict_date(text: Column) -> Column:
    """Parse a calendar date in yyyy-MM-dd format; null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters reuse their values.

    Predicate pushdown through a plain projection inlines the projected expressions into every
    condition, which repeats the parsing. Spark does not push filters through a generator, so the
    columns are emitted by a generator that yields exactly one row.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
