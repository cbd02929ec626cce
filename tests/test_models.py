"""Tests that validate models against held-out data and independent NumPy reference implementations."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    at,
    make_df,
    select,
    to_spark,
    collect_sorted_rows,
)
from tillwatch.models import anomalies, behaviour, returns, tuning, verdicts
from tillwatch.models.logistic import LogisticModel
from tillwatch.plans import models
from tillwatch.risk.scoring import score
from tillwatch.rules import REASON_CODES, STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output

CUT_OFF = date(2025, 2, 1)
BEHAVIOUR_SCHEMA = "user_id int, coupon_used_flag int, failed_attempts int, rto_flag int, refund_flag int"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_fraud_model_outperforms_rule_score_on_holdout(spark, large_dir, output):
    result = to_pandas(models.fraud_verdict_model(spark, large_dir, output.folder))
    holdout_query = "SELECT order_id FROM clean_orders WHERE order_ts >= '2025-02-01'"
    assert sorted(zip(result.order_id)) == collect_sorted_rows(
        select(large_dir, holdout_query)
    )
    assert result.fraud_probability.between(0, 1).all()

    labelled = result.dropna(subset="label")
    aucs = {
        name: auc(labelled.label, labelled[name])
        for name in ("fraud_probability", "risk_score")
    }
    assert aucs["fraud_probability"] > aucs["risk_score"]
    assert labelled.fraud_probability.mean() == pytest.approx(
        labelled.label.mean(), abs=0.04
    )
    reported_aucs = dict(
        collect_sorted_rows(
            output.read("fraud_model_quality").select("predictor", "auc")
        )
    )
    assert reported_aucs == pytest.approx(aucs, abs=1e-3)


def test_holdout_labels_do_not_leak_into_fraud_model(spark, unruly_dir):
    scored = to_spark(
        spark,
        select(
            unruly_dir, "FROM scored_orders LEFT JOIN order_labels USING (order_id)"
        ),
    )

    def predict(label_expr: str):
        labels = scored.selectExpr("order_id", f"{label_expr} AS label").dropna()
        predictions = verdicts.predict_fraud_probabilities(
            scored.drop("label"), labels, CUT_OFF, Output(spark)
        )
        return predictions.drop("label").toArrow()

    assert_results_equal(
        predict("if(order_ts >= '2025-02-01', 1 - label, label)"), predict("label")
    )


def test_return_model_outperforms_cod_baseline_on_holdout(spark, large_dir, output):
    result = to_pandas(models.rto_checkout_model(spark, large_dir, output.folder))
    holdout_query = "SELECT order_id, cod_flag, returned::INT FROM returned_orders WHERE order_ts >= '2025-02-01'"
    assert sorted(
        zip(result.order_id, result.cod_flag, result.rto_flag)
    ) == collect_sorted_rows(select(large_dir, holdout_query))
    assert result.rto_probability.between(0, 1).all()
    assert (
        auc(result.rto_flag, result.rto_probability)
        > auc(result.rto_flag, result.cod_flag) + 0.02
    )
    assert result.rto_probability.mean() == pytest.approx(
        result.rto_flag.mean(), abs=0.015
    )
    assert output.read("return_model_quality").count() == 2


def test_holdout_labels_do_not_leak_into_return_model(spark, unruly_dir):
    orders = to_spark(spark, select(unruly_dir, "FROM order_measures"))

    def predict(label_expr: str):
        relabelled = orders.withColumn("rto_flag", F.expr(label_expr))
        return (
            returns.train_and_predict(relabelled, CUT_OFF, Output(spark))
            .drop("rto_flag")
            .toArrow()
        )

    assert_results_equal(
        predict("if(order_ts >= '2025-02-01', 1 - rto_flag, rto_flag)"),
        predict("rto_flag"),
    )


def test_single_class_model_falls_back_to_base_rate(spark):
    examples = make_df(spark, "label int, size double", [(0, 1.0), (0, 2.0)])
    assert collect_sorted_rows(
        examples.select(LogisticModel.fit(examples, ["size"], 0.1).probability())
    ) == [(0.25,), (0.25,)]


@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
def test_refitted_weights_match_newton_method_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    contributions = select(
        data_dir, "FROM signal_contributions JOIN order_labels USING (order_id)"
    ).to_pandas()
    signals = contributions.pivot(
        index=["order_id", "label"], columns="reason_code", values="signal_value"
    )
    signals = signals.reindex(columns=REASON_CODES).fillna(0).assign(INTERCEPT=1)
    design = signals.to_numpy()
    labels = signals.index.get_level_values("label").to_numpy()
    ridge = np.diag([0.001] * len(REASON_CODES) + [0])
    coefficients = np.zeros(len(REASON_CODES) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )

    result = (
        to_pandas(models.signal_weight_refit(spark, data_dir))
        .set_index("term")
        .loc[signals.columns]
    )
    assert list(result.coefficient) == pytest.approx(coefficients, abs=0.002)
    assert list(result.labelled_orders) == list((signals > 0).sum())
    assert result.current_weight.dropna().to_dict() == STANDARD_RULES.weights


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, unruly_dir):
    orders = select(unruly_dir, "FROM scored_orders ORDER BY order_id").to_pandas()
    features = np.log1p(
        orders[list(anomalies.MEASURES)].astype(float).clip(lower=0)
    ).to_numpy()
    centred = features - features.mean(axis=0)
    expected = (centred @ np.linalg.pinv(np.cov(features.T, bias=True)) * centred).sum(
        axis=1
    )
    result = to_pandas(models.order_anomaly_model(spark, unruly_dir)).sort_values(
        "order_id"
    )
    assert list(result.anomaly_score) == pytest.approx(expected)
    assert list(result.anomaly_flag) == list(expected > 22.46)
    assert list(result.risk_score) == list(orders.risk_score)


def test_anomaly_scores_ignore_constant_and_duplicate_features(spark, output):
    feature_exprs = ("id * id", "id % 7", "3.3", "id % 7", "-id", "9999")
    orders = spark.range(200).selectExpr(
        *(f"{expr} AS {name}" for name, expr in zip(anomalies.MEASURES, feature_exprs))
    )
    anomalies.train(orders, output)
    assert to_pandas(
        anomalies.with_anomaly_score(orders, output)
    ).anomaly_score.mean() == pytest.approx(2)


@pytest.mark.parametrize("data", ["medium_dir", "unruly_dir"])
def test_behaviour_clusters_are_compact_and_deterministic(
    request, spark, sharded, output, data
):
    data_dir = request.getfixturevalue(data)
    result = models.user_behaviour_clusters(spark, data_dir, output.folder)
    shares_query = """
        SELECT user_id, avg(coupon_used_flag) AS coupon_share, avg((failed_attempts > 0)::INT) AS failure_share,
            avg(rto_flag) AS rto_share, avg(refund_flag) AS refund_share
        FROM order_measures WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_results_equal(result.drop("cluster_id"), select(data_dir, shares_query))
    assert collect_sorted_rows(
        models.user_behaviour_clusters(sharded, data_dir)
    ) == collect_sorted_rows(result)

    users = to_pandas(result)
    clusters = to_pandas(output.read("behaviour_centres")).sort_values("cluster_id")
    points, centroids = (
        table[list(behaviour.SHARE_CONDITIONS)].to_numpy()
        for table in (users, clusters)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.cluster_id]
    assert list(clusters.cluster_id) == [0, 1, 2, 3, 4] and clusters.users.sum() == len(
        users
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (
        assigned_distances.sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 9])
def test_near_identical_points_do_not_produce_empty_clusters(spark, output, distinct):
    rows = [
        (user, int(order < user % distinct), 0, 0, 0)
        for user in range(18)
        for order in range(300)
    ]
    result = behaviour.cluster_buyers(make_df(spark, BEHAVIOUR_SCHEMA, rows), output)
    assert collect_sorted_rows(result.select("cluster_id").distinct()) == list(
        zip(range(min(distinct, 5)))
    )


def test_fit_centroids_raises_if_not_converged(spark):
    rows = [
        (user, int(order < user), 0, 0, 0) for user in range(9) for order in range(300)
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        behaviour.fit_centroids(
            behaviour.compute_behaviour_shares(make_df(spark, BEHAVIOUR_SCHEMA, rows)),
            5,
            seed=0,
            max_passes=1,
        )


@pytest.fixture(scope="module")
def misjudged(spark):
    """Return labelled orders where discounts above 30% predict fraud. The standard rules miss this and penalize failed payments instead."""
    rng, rows = Random(9), []
    for order_id in range(3000):
        discount = rng.choice([0.0, 0.0, 10.0, 35.0])
        is_fraud = rng.random() < (0.9 if discount > 30 else 0.05)
        rows.append(
            (
                order_id,
                discount,
                rng.randrange(4),
                rng.randrange(30),
                int(is_fraud),
                at(weeks=order_id % 5),
            )
        )
    schema = "order_id int, discount_pct double, failed_attempts int, device_orders_count int"
    return make_df(spark, f"{schema}, label int, reviewed_ts timestamp_ntz", rows)


def run_tuning(orders, **settings):
    labels = orders.select("order_id", "label", "reviewed_ts")
    return sorted(
        tuning.tune_rules(
            orders.drop("label", "reviewed_ts"), labels, **settings
        ).collect()
    )


def test_tuning_finds_predictive_signal_and_promotes_only_better_challengers(misjudged):
    history = run_tuning(misjudged)
    assert [week.training_verdicts for week in history] == [0, 600, 1200, 1800, 2400]
    assert [week.promoted for week in history[:2]] == [False, True]
    for previous_week, week in zip(history, history[1:]):
        assert week.promoted == (week.challenger_quality > week.champion_quality + 0.01)
        assert week.promoted or week.rules_in_force == previous_week.rules_in_force

    rules = RuleSet.from_json(history[-2].rules_in_force)
    assert (
        rules.high_discount_pct == 30
        and rules.weights["HIGH_DISCOUNT"] > 5 * rules.weights["PAYMENT_FAIL_SPIKE"]
    )
    last_week = to_pandas(score(misjudged.where("order_id % 5 = 4"), rules))
    production_auc = auc(
        last_week.label, last_week.risk_band.map({"Low": 0, "Medium": 1, "High": 2})
    )
    assert history[-1].champion_quality == pytest.approx(production_auc)
    assert production_auc > history[-1].starting_quality + 0.15


def test_tuning_evaluates_every_week_of_eighty_week_history(misjudged):
    orders = misjudged.where("order_id < 1600").withColumn(
        "reviewed_ts",
        F.expr(
            "timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(order_id % 80 * 7)"
        ),
    )
    history = run_tuning(orders, min_each=2)
    assert [(week.training_verdicts, week.week_verdicts) for week in history] == [
        (20 * i, 20) for i in range(80)
    ]
    assert any(week.promoted for week in history[:10])


def test_band_thresholds_use_all_prior_verdicts_after_sparse_weeks(misjudged):
    def get_last_evaluation(week_expr: str):
        reviewed_ts = F.expr(
            f"timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(7 * if(order_id < 2400, {week_expr}, 5))"
        )
        # Only the last week has both enough verdicts and an earlier week to train on.
        return run_tuning(misjudged.withColumn("reviewed_ts", reviewed_ts))[-1]

    after_sparse_weeks = get_last_evaluation("greatest(order_id - 2395, 0)")
    assert (
        after_sparse_weeks == get_last_evaluation("0") and after_sparse_weeks.promoted
    )


def test_tuning_has_no_lookahead_and_requires_minimum_verdicts(misjudged):
    assert run_tuning(misjudged.where("order_id % 5 < 3")) == run_tuning(misjudged)[:3]
    assert {week.rules_in_force for week in run_tuning(misjudged, min_each=600)} == {
        STANDARD_RULES.to_json()
    }
