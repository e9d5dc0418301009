"""Labelled unions of DataFrames that share a schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by name, adding each DataFrame's key as a leading ``label_col`` column."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
