"""Exact sums that never return null or overflow silently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error

WIDE_MONEY_TYPE = "decimal(20,2)"
REPORT_MONEY_TYPE = "decimal(12,2)"


def cast_or_fail(amount: Column, data_type: str = WIDE_MONEY_TYPE) -> Column:
    """Downcast a non-null amount, failing the job on overflow regardless of ANSI mode."""
    message = concat(
        lit("Total "), amount.cast("string"), lit(f" does not fit {data_type}")
    )
    return coalesce(amount.try_cast(data_type), raise_error(message))


def sum_money(amount: Column | str, data_type: str = WIDE_MONEY_TYPE) -> Column:
    """Return the exact sum of amounts, or zero if there are none."""
    return cast_or_fail(coalesce(F.sum(amount), lit(0)), data_type)


def sum_counts(count: Column | str) -> Column:
    """Return the sum of partial counts, or zero if there are none."""
    return coalesce(F.sum(count), lit(0))
