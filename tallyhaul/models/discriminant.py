"""Linear discriminant analysis, fitted from a single aggregation.

The sufficient statistics are each class's row count and its sums of features and feature products.
Features are rounded to fixed-point thousandths, so the fit is deterministic regardless of summation
order. The statistics are also additive across folds, so cross-validation needs no extra pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from tallyhaul.storage.scratch import materialize

_SCALE = 1_000
_RIDGE = 1e-4
_TILE_ROWS, _TILE_CLASSES = 20_000, 2_000

Label = str | bool


def compute_class_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate the moments of non-null features by ``label`` and a low-cardinality ``fold``.

    ``sums`` is the sum of ``z z^T`` in row-major order, where ``z`` is ``[1, *features]``.
    """
    terms = [str(_SCALE), *(f"bigint(rint({name} * {_SCALE}))" for name in features)]
    sums = ", ".join(
        f"sum(cast({a} * {b} as decimal(28,0)))" for a, b in product(terms, terms)
    )
    return df.groupBy("label", "fold").agg(expr(f"array({sums})").alias("sums"))


def fit(moments: DataFrame) -> dict[Label, np.ndarray]:
    """Fit an intercept and feature weights per class. Scores are log-odds up to a constant.

    Collects all moments to the driver, so use it only for low-cardinality labels such as booleans.
    """
    by_class: dict[Label, np.ndarray] = {}
    for label, _, sums in sorted(moments.collect()):
        matrix = np.array(sums, float).reshape(math.isqrt(len(sums)), -1) / _SCALE**2
        by_class[label] = by_class.get(label, 0) + matrix
    if not by_class:
        return {}
    n_rows = sum(sums[0, 0] for sums in by_class.values())
    scatter = sum(
        s[1:, 1:] - np.outer(s[0, 1:], s[0, 1:]) / s[0, 0] for s in by_class.values()
    )
    covariance = scatter / n_rows + _RIDGE * np.eye(len(scatter))
    model = {}
    for label, sums in by_class.items():
        mean = sums[0, 1:] / sums[0, 0]
        weights = np.linalg.solve(covariance, mean)
        model[label] = np.append(
            np.log(sums[0, 0] / n_rows) - mean @ weights / 2, weights
        )
    return model


def linear_score(coefficients: np.ndarray, features: Sequence[str]) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    terms = zip(coefficients.tolist(), ["1", *features])
    return expr(" + ".join(f"{weight!r}D * {term}" for weight, term in terms))


def cross_val_predict(
    df: DataFrame, key: str, features: Sequence[str], n_folds: int
) -> DataFrame:
    """Return each row's unique ``key``, its ``label`` and its out-of-fold ``predicted`` class.

    ``fold`` is zero-based, and ``label`` is a nullable string. Every row is scored against every
    class, in tiles of rows by classes, and ties resolve to the greatest label. The prediction is
    null only if the other folds have no labels.
    """
    moments = compute_class_moments(df.dropna(subset="label"), features)
    oof_moments = materialize(_out_of_fold_moments(moments, len(features) + 1, n_folds))
    pooled_stats = _pooled_covariance(oof_moments, len(features) + 1)
    n_slices = max(math.ceil(df.count() / n_folds / _TILE_ROWS), 1)
    n_blocks = max(math.ceil(oof_moments.count() / n_folds / _TILE_CLASSES), 1)

    def predict_tile(tile: pa.Table, class_block: pa.Table) -> pa.Table:
        best_scores = np.full(len(tile), -np.inf)
        best_indices = np.full(len(tile), -1)
        class_block = class_block.sort_by("label")
        if len(tile) and len(class_block):
            n_rows, covariance = pooled_stats[tile["fold"][0].as_py()]
            columns = [tile[name].to_numpy() for name in features]
            for class_index, (class_count, *sums) in enumerate(
                class_block["sums"].to_pylist()
            ):
                mean = np.array(sums[: len(features)]) / class_count
                weights = np.linalg.solve(covariance, mean)
                intercept = np.log(class_count / n_rows) - mean @ weights / 2
                scores = sum(map(np.multiply, weights, columns), intercept)
                best_indices[scores >= best_scores] = class_index
                best_scores = np.maximum(best_scores, scores)
        predicted = class_block["label"].take(
            pa.array(best_indices, mask=best_indices < 0)
        )
        return pa.table(
            [tile[key], tile["label"], predicted, best_scores], schema.names
        )

    schema = df.selectExpr(key, "label", "label AS predicted", "0D AS score").schema
    tiles = _group_into_tiles(
        df.select(key, "label", "fold", *features), key, "slice", n_slices, n_blocks
    )
    cogrouped = tiles.cogroup(
        _group_into_tiles(oof_moments, "label", "block", n_blocks, n_slices)
    )
    return (
        cogrouped.applyInArrow(predict_tile, schema)
        .groupBy(key, "label")
        .agg(max_by("predicted", struct("score", "predicted")).alias("predicted"))
    )


def _out_of_fold_moments(moments: DataFrame, dim: int, n_folds: int) -> DataFrame:
    """Total the other folds' ``sums`` for each ``fold`` and ``label``, in unscaled units."""
    other_folds = array_remove(lit(list(range(n_folds))), col("fold").cast("int"))
    sums = (F.sum(col("sums")[i]).cast("double") / _SCALE**2 for i in range(dim**2))
    grouped = moments.withColumn("fold", explode(other_folds)).groupBy("fold", "label")
    return grouped.agg(array(*sums).alias("sums"))


def _pooled_covariance(
    oof_moments: DataFrame, dim: int
) -> dict[int, tuple[float, np.ndarray]]:
    """Return each fold's training row count and pooled within-class covariance."""
    scatter = ", ".join(
        f"sum(cast(sums[{i * dim + j}] - sums[{i}] * sums[{j}] / sums[0] as decimal(38,12)))"
        for i, j in product(range(1, dim), repeat=2)
    )
    totals = oof_moments.groupBy("fold").agg(
        expr("sum(sums[0])"), expr(f"array({scatter})")
    )
    ridge = _RIDGE * np.eye(dim - 1)
    return {
        fold: (n_rows, np.array(sums, float).reshape(ridge.shape) / n_rows + ridge)
        for fold, n_rows, sums in totals.collect()
    }


def _group_into_tiles(
    df: DataFrame, key: str, axis: str, n_buckets: int, n_replicas: int
) -> GroupedData:
    """Hash rows into ``n_buckets`` along one tile axis and replicate them along the other."""
    other_axis = "block" if axis == "slice" else "slice"
    bucketed = df.withColumn(axis, pmod(F.hash(key, lit(axis)), lit(n_buckets)))
    replicated = bucketed.withColumn(
        other_axis, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    return replicated.groupBy("fold", "slice", "block")
