"""Ordered validation rules: a row is rejected for the first rule that it violates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, when

REASON_COLUMN = "rejection_reason_code"
MESSAGE_COLUMN = "error_message"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects rows where ``broken`` is true. A null condition is not a violation."""

    code: str
    broken: Column
    message: Column | None = None


def apply_rules(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add the code of the first violated rule and, if the rules have messages, its message."""
    result_cols = {
        REASON_COLUMN: _first_violation(rules, [rule.code for rule in rules])
    }
    if any(rule.message is not None for rule in rules):
        result_cols[MESSAGE_COLUMN] = _first_violation(
            rules, [rule.message for rule in rules]
        )
    return df.withColumns(result_cols)


def is_rejected() -> Column:
    """Return a predicate that is true for rows rejected by ``apply_rules``."""
    return col(REASON_COLUMN).isNotNull()


def filter_valid_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reason and message columns."""
    return classified_df.filter(~is_rejected()).drop(REASON_COLUMN, MESSAGE_COLUMN)


def rejected_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return classified_df.filter(is_rejected())


def exclude_rejected(
    records: DataFrame, rejections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the records not in the rejection ledger, unmodified and ready to resubmit."""
    return records.join(rejections.select(*keys), list(keys), "left_anti")


def first_error(order_col: str) -> Column:
    """Aggregate to the error message of the earliest rejected row, or null if there is none."""
    return min_by(MESSAGE_COLUMN, when(is_rejected(), col(order_col)))


def _first_violation(
    rules: Sequence[ValidationRule], values: Sequence[Column | str | None]
) -> Column:
    case_expr = when(rules[0].broken, values[0])
    for rule, value in zip(rules[1:], values[1:]):
        case_expr = case_expr.when(rule.broken, value)
    return case_expr
