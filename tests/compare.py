"""Helpers for comparing Spark results with DuckDB SQL results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from tallyhaul.concurrency import run_concurrently
from tallyhaul.sources.tables import TABLE_SCHEMAS, table_path


class Case(NamedTuple):
    """A Spark session and data directory to run a query against."""

    label: str
    spark: SparkSession
    data_dir: str


def check_all_cases(
    cases: Sequence[Case], check: Callable[[SparkSession, str], None]
) -> None:
    """Run a check on all cases concurrently, adding the case label to any failure."""

    def run_case(case: Case) -> None:
        try:
            check(case.spark, case.data_dir)
        except Exception as error:
            error.add_note(f"Case: {case.label}")
            raise

    run_concurrently(cases[0].spark, *(partial(run_case, case) for case in cases))


def count_scanned_rows(df: DataFrame, scan_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``scan_counter`` whenever one is read from its file."""

    @pandas_udf("boolean")
    def count_rows(values: pd.Series) -> pd.Series:
        scan_counter.add(len(values))
        return pd.Series(True, values.index)

    return df.where(count_rows(df.columns[0]))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the DuckDB query's, ignoring row order."""
    columns, expected = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    assert_rows(actual_df, expected)


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 4) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
