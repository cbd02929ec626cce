"""Weekly champion/challenger tuning of the rules from analyst verdicts.

Each week, a challenger is trained on all earlier verdicts and evaluated on that week's verdicts as a holdout set.
It replaces the active rules only if its risk bands separate fraudulent from legitimate orders better.

A single pass computes the weekly Gram matrices, whose running total determines every least-squares fit. Each evaluation
then scores three rule sets on the current and all earlier weeks, and collects only the score histograms.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillwatch.functions.times import week_start
from tillwatch.risk.scoring import (
    POINT_SCALE,
    points_to_score,
    build_signal_value_exprs,
)
from tillwatch.rules import REASON_CODES, MAX_SCORE, STANDARD_RULES, RuleSet
from tillwatch.sources.literals import inline_literal_rows, create_literal_df
from tillwatch.sources.scratch import materialize, drop_scratch_tables

# Candidate values for each challenger threshold. No signal depends on more than one of these thresholds.
THRESHOLD_OPTIONS = {
    "high_discount_pct": (30, 40, 50, 60),
    "full_severity_pct": (None, 80),
    "repeat_coupon_orders": (2, 3, 5),
    "device_coupon_users": (2, 3, 5),
    "new_user_days": (3, 7, 14, 30),
    "high_rto_rate": (0.15, 0.20, 0.25, 0.35),
    "full_reuse_orders": (10, 20, 50),
    "outlier_z": (2.0, 2.5, 3.0),
    "refunded_orders": (1, 2, 3),
}

# Regularization towards the baseline weights, equivalent to this many verdicts on orders with the signal.
_PRIOR_VERDICTS = 20

_HISTORY_SCHEMA = """
    week_start date, training_verdicts bigint, week_verdicts bigint, week_fraud_verdicts bigint,
    starting_quality double, champion_quality double, challenger_quality double, promoted boolean,
    rules_in_force string"""


class _FeatureLayout:
    """Maps every signal variant to an index in a feature vector that starts with the constant 1 and the label."""

    def __init__(self, start: RuleSet, columns: Sequence[str]) -> None:
        variants = [
            start.changed(**{name: value})
            for name, values in THRESHOLD_OPTIONS.items()
            for value in values
        ]
        signal_exprs = (
            expr
            for rules in (start, *variants)
            for expr in build_signal_value_exprs(rules, columns)
        )
        self.columns = columns
        self.formulas = ["1", "label", *dict.fromkeys(signal_exprs)]

    def used_by(self, rules: RuleSet) -> list[int]:
        return [
            self.formulas.index(expr)
            for expr in build_signal_value_exprs(rules, self.columns)
        ]


def _compute_weekly_gram_matrices(
    examples: DataFrame, num_features: int
) -> Iterator[tuple[date, np.ndarray]]:
    """Yield each week in order with its Gram matrix (the sums of pairwise feature products)."""
    product_sums = array(
        *(F.expr(f"sum(value * features[{index}])") for index in range(num_features))
    )
    nonzero = examples.selectExpr(
        "*", "posexplode(features) AS (feature, value)"
    ).where("value != 0")
    rows = (
        nonzero.groupBy("week", "feature")
        .agg(product_sums)
        .orderBy("week")
        .toLocalIterator()
    )
    for week, week_rows in groupby(rows, lambda row: row.week):
        gram = np.zeros((num_features, num_features))
        for _, feature_index, row in week_rows:
            gram[feature_index] = np.round(row, 6)
        yield week, gram


def _fit_challenger(
    gram: np.ndarray, layout: _FeatureLayout, start: RuleSet
) -> RuleSet:
    """Fit thresholds and weights by ridge regression on the label, so one point is roughly 1% of fraud risk."""
    centered_gram = gram - np.outer(gram[0], gram[0]) / gram[0, 0]
    prior_weights = np.array([start.weights[code] for code in REASON_CODES]) / MAX_SCORE

    def fit_ridge(rules: RuleSet) -> tuple[float, np.ndarray]:
        indices = layout.used_by(rules)
        regularized_gram = centered_gram[
            np.ix_(indices, indices)
        ] + _PRIOR_VERDICTS * np.eye(len(indices))
        rhs = centered_gram[indices, 1] + _PRIOR_VERDICTS * prior_weights
        weights = np.linalg.solve(regularized_gram, rhs).clip(0, 1)
        return (
            round(weights @ regularized_gram @ weights - 2 * weights @ rhs, 6),
            weights,
        )

    best = start
    for name, values in THRESHOLD_OPTIONS.items():
        best = min(
            [best, *(best.changed(**{name: value}) for value in values)],
            key=lambda rules: fit_ridge(rules)[0],
        )
    return best.changed(
        weights={
            code: round(MAX_SCORE * weight)
            for code, weight in zip(REASON_CODES, fit_ridge(best)[1])
        }
    )


def _compute_score_histograms(
    examples: DataFrame,
    layout: _FeatureLayout,
    rule_sets: Sequence[RuleSet],
    week: date,
) -> np.ndarray:
    """Count verdicts by period (before or during ``week``), rule set, label and score."""
    rows = [
        (
            index,
            layout.used_by(rules),
            [rules.weights[code] * POINT_SCALE for code in REASON_CODES],
        )
        for index, rules in enumerate(rule_sets)
    ]
    points_expr = " + ".join(
        f"rint(features[used[{index}]] * weights[{index}])"
        for index in range(len(REASON_CODES))
    )
    counts = (
        examples.select(
            "*",
            inline_literal_rows(
                rows, "rival int, used array<int>, weights array<double>"
            ),
        )
        .groupBy(
            (col("week") == week).cast("int"),
            "rival",
            "label",
            points_to_score(points_expr),
        )
        .count()
    )
    histograms = np.zeros((2, len(rule_sets), 2, MAX_SCORE + 1))
    for *bin_index, verdict_count in counts.collect():
        histograms[tuple(bin_index)] = verdict_count
    return histograms


def _match_band_workload(
    rules: RuleSet,
    histogram: np.ndarray,
    start: RuleSet,
    baseline_histogram: np.ndarray,
) -> RuleSet:
    """Set the band thresholds so each band's order count is as close as possible to that under the baseline rules."""
    counts_at_or_above = histogram.sum(axis=0)[::-1].cumsum()[::-1]

    def match_threshold(baseline_threshold: int) -> int:
        return 1 + int(
            np.abs(
                counts_at_or_above[1:]
                - baseline_histogram[:, baseline_threshold:].sum()
            ).argmin()
        )

    return rules.changed(
        medium_from=match_threshold(start.medium_from),
        high_from=match_threshold(start.high_from),
    )


def _compute_band_auc(histogram: np.ndarray, rules: RuleSet) -> float | None:
    """Return the probability that a fraudulent order is in a higher band than a legitimate one, counting ties as half."""
    legit, fraud = np.array(
        [
            band.sum(axis=1)
            for band in np.hsplit(histogram, [rules.medium_from, rules.high_from])
        ]
    ).T
    num_pairs = legit.sum() * fraud.sum()
    return (
        float(fraud @ (legit.cumsum() - legit / 2) / num_pairs) if num_pairs else None
    )


def _run_weekly_backtest(
    examples: DataFrame,
    layout: _FeatureLayout,
    start: RuleSet,
    min_each: int,
    margin: float,
) -> Iterator[tuple]:
    """Yield one ``_HISTORY_SCHEMA`` row per week, comparing the champion with a challenger trained on all earlier weeks."""
    num_features = len(layout.formulas)
    champion = start
    training_gram = np.zeros((num_features, num_features))
    for week, week_gram in _compute_weekly_gram_matrices(examples, num_features):
        training_verdicts = int(training_gram[0, 0])
        challenger = (
            _fit_challenger(training_gram, layout, start)
            if training_verdicts
            else start
        )
        examples_to_date = examples.where(col("week") <= week)
        training_hists, holdout_hists = _compute_score_histograms(
            examples_to_date, layout, (start, champion, challenger), week
        )
        if training_verdicts:
            challenger = _match_band_workload(
                challenger, training_hists[2], start, training_hists[0]
            )
        baseline_auc, champion_auc, challenger_auc = map(
            _compute_band_auc, holdout_hists, (start, champion, challenger)
        )
        legit, fraud = map(int, holdout_hists[0].sum(axis=1))
        promoted = (
            min(legit, fraud) >= max(min_each, 1)
            and challenger_auc > champion_auc + margin
        )
        champion = challenger if promoted else champion
        yield week, training_verdicts, legit + fraud, fraud, baseline_auc, champion_auc, challenger_auc, promoted, champion.to_json()
        training_gram += week_gram


def tune_rules(
    orders: DataFrame,
    labels: DataFrame,
    start: RuleSet = STANDARD_RULES,
    min_each: int = 5,
    margin: float = 0.01,
) -> DataFrame:
    """Return one row per week of verdicts with the baseline, champion and challenger AUCs and the promotion decision.

    ``orders`` should hold point-in-time features, as of when each order was placed. ``start`` is the baseline rule set.
    A challenger is promoted if it beats the champion by more than ``margin`` in a week with at least ``min_each``
    verdicts per class. ``rules_in_force`` is the active rule set after each week, as JSON for ``RuleSet.from_json``.
    """
    layout = _FeatureLayout(start, orders.columns)
    feature_vector = array(
        *(F.expr(f"double({formula})") for formula in layout.formulas)
    )
    columns = (
        week_start("reviewed_ts").alias("week"),
        "label",
        feature_vector.alias("features"),
    )
    # Sort before materializing so each evaluation can skip the data of later weeks.
    examples = materialize(
        orders.join(labels, "order_id").select(*columns).orderBy("week", "order_id"),
        "verdicts",
    )
    history = create_literal_df(
        orders.sparkSession,
        _run_weekly_backtest(examples, layout, start, min_each, margin),
        _HISTORY_SCHEMA,
    )
    drop_scratch_tables(examples)
    return history
