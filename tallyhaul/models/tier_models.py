"""Models that predict current tiers and six-month tier upgrades from shipping activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    try_divide,
)

from tallyhaul.models import discriminant
from tallyhaul.operators.temporal import as_of_lookup
from tallyhaul.schemas import TIER_KEY
from tallyhaul.shipping.tiers import TIERS, get_latest_tiers, tier_rank
from tallyhaul.storage.scratch import materialize

_NUM_FOLDS = 5
_HORIZON_MONTHS = 6
_TRAINING_PERIODS = 2


def infer_tiers(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest ``actual_tier`` and a ``predicted_tier`` for each customer with shipments.

    Predictions are out-of-fold: each fold is scored by a model trained on the others. Accuracy on
    customers with a known tier therefore indicates how reliable the predictions are for the rest.
    """
    count = F.count("*")
    active_days = datediff(F.max("shipment_date"), F.min("shipment_date"))
    features = {
        "volume": log(count),
        "pace": log(count / (active_days + 30)),
        "cost_level": cost_level(F.sum("shipping_cost"), count),
    }
    customers = materialize(
        shipments.groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
        .join(
            get_latest_tiers(history).withColumnRenamed("tier", "label"),
            "customer_id",
            "left",
        )
        .withColumn("fold", pmod(F.hash("customer_id"), lit(_NUM_FOLDS)))
    )
    predictions = discriminant.cross_val_predict(
        customers, "customer_id", list(features), _NUM_FOLDS
    )
    return predictions.toDF("customer_id", "actual_tier", "predicted_tier")


def score_tier_upgrades(
    shipments: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Score the six-month upgrade probability of customers below the top tier at ``cutoff``.

    The model is trained on the two six-month periods up to the cutoff, so later rows cannot leak
    into the scores. They only populate ``upgraded``, the ground truth for evaluation.
    """
    examples = materialize(_build_period_examples(shipments, history, cutoff))
    features = ["is_second", "is_third", "volume", "is_idle", "cost_level", "tenure"]
    train_df = examples.filter(col("period") < 0).withColumns(
        {"label": col("upgraded"), "fold": col("period")}
    )
    model = discriminant.fit(discriminant.compute_class_moments(train_df, features))
    if len(model) == 2:
        score = 1 / (
            1 + exp(discriminant.linear_score(model[False] - model[True], features))
        )
    else:
        score = lit(float(True in model))
    scoring_df = examples.filter(col("period") == 0)
    return scoring_df.select("customer_id", "tier", "upgraded", score.alias("score"))


def cost_level(spend: Column, n_shipments: Column) -> Column:
    """Return ln(1 + mean cost), treating a negative or null mean as 0."""
    return log1p(greatest(try_divide(spend.cast("double"), n_shipments), lit(0.0)))


def _build_period_examples(
    shipments: DataFrame, history: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and labels per customer and ``period`` (0 at the cutoff, negative before)."""

    def explode_periods(df: DataFrame, last_period: int) -> DataFrame:
        periods = sequence(lit(-_TRAINING_PERIODS), lit(last_period))
        exploded = df.withColumn("period", explode(periods))
        day_after = add_months(
            date_add(lit(cutoff), 1), col("period") * _HORIZON_MONTHS
        )
        return exploded.withColumn("day", date_sub(day_after, 1))

    versions = history.select(
        *TIER_KEY, "tier", col("tier_updated_date").alias("since")
    )
    as_of_dates = explode_periods(
        history.select("customer_id").distinct(), last_period=1
    )
    rank = tier_rank("tier")
    is_upgrade = (
        lead(rank).over(Window.partitionBy("customer_id").orderBy("day")) > rank
    )
    tier_snapshots = (
        as_of_lookup(as_of_dates, versions, ["customer_id"], "day", "tier_updated_date")
        .withColumn("upgraded", coalesce(is_upgrade, lit(False)))
        .filter((col("period") <= 0) & (rank < len(TIERS)))
    )
    recent_activity = (
        explode_periods(shipments, last_period=0)
        .filter(datediff("day", "shipment_date").between(0, 179))
        .groupBy("customer_id", "period")
        .agg(F.count("*").alias("shipments"), F.sum("shipping_cost").alias("spend"))
    )
    return tier_snapshots.join(
        recent_activity, ["customer_id", "period"], "left"
    ).withColumns(
        {
            "is_second": (rank == 2).cast("double"),
            "is_third": (rank == 3).cast("double"),
            "volume": log1p(coalesce("shipments", lit(0))),
            "is_idle": isnull("shipments").cast("double"),
            "cost_level": cost_level(col("spend"), col("shipments")),
            "tenure": log1p(datediff("day", "since")),
        }
    )
