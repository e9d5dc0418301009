"""Tests that the models beat their baselines on held-out data without data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhaul.models import discriminant, projections, queries, tier_models
from tallyhaul.models.expected_sql import TIER_MIX_PROJECTION
from tallyhaul.shipping.expected_sql import enriched
from tallyhaul.shipping.tiers import TIERS
from tallyhaul.sources.tables import read_staged
from tallyhaul.storage.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows, check_all_cases, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def build_tiers_as_of_sql(as_of_date: str) -> str:
    return f"""SELECT customer_id, arg_max(tier, tier_updated_date) AS tier FROM staged_tiers
               WHERE tier_updated_date <= '{as_of_date}' GROUP BY customer_id"""


def load_inputs_as_of(spark, data_dir: str, as_of_date: date) -> tuple:
    shipments_df, history_df = read_staged(spark, data_dir)
    return (
        shipments_df.where(col("shipment_date") <= as_of_date),
        history_df.where(col("tier_updated_date") <= as_of_date),
    )


def test_forecast_beats_trailing_mean_without_lookahead(spark, large_dir):
    sql = f"""SELECT tier, sum(shipping_cost)::DOUBLE / 28 FROM ({enriched()})
              WHERE shipment_date BETWEEN '2023-11-06' AND '2023-12-03' GROUP BY tier"""
    baseline = dict(run_sql(sql, large_dir)[1])
    forecast_df = queries.spend_forecast(spark, large_dir)
    rows = forecast_df.collect()
    abs_error = sum(abs(row.forecast_spend - float(row.actual_spend)) for row in rows)
    assert abs_error <= 0.8 * sum(
        abs(baseline[row.tier] - float(row.actual_spend)) for row in rows
    )
    train_inputs = load_inputs_as_of(spark, large_dir, date(2023, 12, 3))
    train_only_forecast_df = projections.forecast_spend(
        *train_inputs, date(2023, 12, 4)
    )
    assert_rows(
        train_only_forecast_df.drop("actual_spend"),
        forecast_df.drop("actual_spend").collect(),
    )


def test_forecast_covers_every_tier_and_day(cases):
    def check(spark, data_dir):
        sql = f"""SELECT tier, day, sum(if(shipment_date = day, shipping_cost, 0))
                  FROM (SELECT *, DATE '2023-12-04' + unnest(range(28))::INT AS day
                        FROM ({enriched()}))
                  GROUP BY tier, day HAVING min(shipment_date) < '2023-12-04'"""
        forecast_df = queries.spend_forecast(spark, data_dir)
        assert_rows(forecast_df.drop("forecast_spend"), run_sql(sql, data_dir)[1])
        assert all(0 <= row.forecast_spend < math.inf for row in forecast_df.collect())

    check_all_cases(cases, check)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_tier_inference_beats_majority_class_baseline(spark, data_root, size):
    labelled_rows = (
        queries.infer_unknown_tiers(spark, f"{data_root}/{size}").dropna().collect()
    )
    correct_count = sum(row.predicted_tier == row.actual_tier for row in labelled_rows)
    majority_count = max(Counter(row.actual_tier for row in labelled_rows).values())
    assert (correct_count - majority_count) / len(labelled_rows) >= 0.08


def test_tier_inference_does_not_leak_own_label(spark, awkward_dir):
    shipments_df, history_df = read_staged(spark, awkward_dir)
    is_target_customer = col("customer_id") == "C1"
    relabelled_df = history_df.withColumn(
        "tier", when(is_target_customer, "Own").otherwise("Others")
    )
    prediction_df = tier_models.infer_tiers(shipments_df, relabelled_df).where(
        is_target_customer
    )
    assert_rows(prediction_df, [("C1", "Own", "Others")])


def test_every_customer_with_shipments_gets_an_observed_tier(cases):
    def check(spark, data_dir):
        sql = f"""SELECT DISTINCT customer_id, tier FROM staged_shipments
                  LEFT JOIN ({build_tiers_as_of_sql("9999-12-31")}) USING (customer_id)"""
        expected = run_sql(sql, data_dir)[1]
        predictions_df = queries.infer_unknown_tiers(spark, data_dir)
        assert_rows(predictions_df.drop("predicted_tier"), expected)
        observed_tiers = {tier for _, tier in expected} - {None}
        assert {
            row.predicted_tier for row in predictions_df.collect()
        } <= observed_tiers

    check_all_cases(cases, check)


def test_upgrade_scores_meet_auc_threshold_without_lookahead(spark, large_dir):
    scores_df = queries.tier_upgrade_likelihood(spark, large_dir)
    cutoff = date(2023, 6, 30)
    pdf = scores_df.toPandas()
    positive_ranks = pdf.score.rank()[pdf.upgraded]
    negative_count = (~pdf.upgraded).sum()
    assert (
        positive_ranks.mean() - (len(positive_ranks) + 1) / 2
    ) / negative_count >= 0.58
    train_only_scores_df = tier_models.score_tier_upgrades(
        *load_inputs_as_of(spark, large_dir, cutoff), cutoff
    )
    assert_rows(
        train_only_scores_df.drop("upgraded"), scores_df.drop("upgraded").collect()
    )


def test_every_customer_below_top_tier_gets_a_score(cases):
    def check(spark, data_dir):
        days = "2023-06-30", "2023-12-31"
        tiers_before, tiers_after = (
            dict(run_sql(build_tiers_as_of_sql(day), data_dir)[1]) for day in days
        )
        expected = [
            (customer, tier, tiers_after[customer] in TIERS[TIERS.index(tier) + 1 :])
            for customer, tier in tiers_before.items()
            if tier in TIERS[:-1]
        ]
        scores_df = queries.tier_upgrade_likelihood(spark, data_dir)
        assert_rows(scores_df.where("score BETWEEN 0 AND 1").drop("score"), expected)

    check_all_cases(cases, check)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_deterministic(spark, data_root, size):
    segments_df = queries.customer_segments(spark, f"{data_root}/{size}")
    pdf = segments_df.toPandas()
    features = pdf[["volume", "cost_level", "idle_days"]].to_numpy(float)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [scaled[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((scaled - centroids[pdf.segment]) ** 2).sum() <= 0.45 * (scaled**2).sum()
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_rows(
        queries.customer_segments(other_session, f"{data_root}/{size}"),
        segments_df.collect(),
    )


def test_every_customer_with_shipments_gets_features_and_a_segment(cases):
    def check(spark, data_dir):
        sql = f"""SELECT customer_id, ifnull(tier, 'Unknown'), ln(count(*)),
                         ln(1 + greatest(avg(shipping_cost), 0)),
                         max(max(shipment_date)) OVER () - max(shipment_date)
                  FROM staged_shipments LEFT JOIN ({build_tiers_as_of_sql("9999-12-31")}) USING (customer_id)
                  GROUP BY customer_id, tier"""
        segments_df = queries.customer_segments(spark, data_dir).where(
            "segment BETWEEN 0 AND 4"
        )
        assert_rows(segments_df.drop("segment"), run_sql(sql, data_dir)[1])

    check_all_cases(cases, check)


def test_large_transition_matrix_is_multiplied_using_joins(
    strained, awkward_dir, monkeypatch
):
    monkeypatch.setattr(projections, "_MOST_LOCAL_PAIRS", 1)
    projection_df = projections.project_tier_mix(
        read_staged(strained, awkward_dir)[1], months=3
    )
    sql = f"FROM ({TIER_MIX_PROJECTION}) WHERE months_ahead <= 3"
    assert_matches_sql(projection_df, sql, awkward_dir)


def test_tier_inference_covers_all_customers_with_high_cardinality_labels(spark):
    df = spark.range(22_000).selectExpr(
        "string(id) AS customer_id",
        "id % 2 * 100 + id % 7 AS shipping_cost",
        "DATE '2024-01-01' AS shipment_date",
        "if(id % 2 = 1, 'Gold', string(id)) AS tier",
        "DATE '2024-01-01' AS tier_updated_date",
    )
    predictions_df = tier_models.infer_tiers(df.drop("tier"), df)
    count_exprs = "count(predicted_tier)", "count_if(predicted_tier = actual_tier)"
    assert_rows(
        materialize(predictions_df).selectExpr(*count_exprs), [(22_000, 11_000)]
    )


def test_tier_inference_predicts_every_class_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(discriminant, "_TILE_ROWS", 200)
    monkeypatch.setattr(discriminant, "_TILE_CLASSES", 50)
    df = spark.range(2_400).selectExpr(
        "string(id) AS customer_id",
        "exp(id % 120 / 10) AS shipping_cost",
        "DATE '2024-01-01' AS shipment_date",
        "string(id % 120) AS tier",
        "DATE '2024-01-01' AS tier_updated_date",
    )
    predictions_df = tier_models.infer_tiers(df.drop("tier"), df)
    assert predictions_df.where("predicted_tier = actual_tier").count() == 2_400
