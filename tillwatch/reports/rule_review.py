"""Evaluate the scoring rules against order outcomes and analyst verdicts."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from tillwatch.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    coalesce_zero,
    safe_divide,
    total,
)
from tillwatch.functions.times import MICROSECOND, micros_between
from tillwatch.operators.ordered import exact_median
from tillwatch.risk.cleaning import build_order_labels
from tillwatch.risk.scoring import (
    score_to_band,
    explode_signals,
    score,
    points_to_score,
    with_points,
)
from tillwatch.rules import REASON_CODES, MAX_SCORE, STANDARD_RULES, RuleSet
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import materialize

# These two signals are nonzero for every order, so they count towards a combination only at their maximum value.
_ALWAYS_PRESENT_CODES = ("PINCODE_REUSE", "DEVICE_REUSE")


def fill_missing_scores(metrics_by_score: DataFrame) -> DataFrame:
    """Return a row for every possible ``risk_score``, filling missing metrics with 0."""
    all_scores = metrics_by_score.sparkSession.range(0, MAX_SCORE + 1, 1, 1).selectExpr(
        "int(id) AS risk_score"
    )
    return all_scores.join(metrics_by_score, "risk_score", "left").fillna(0)


def rule_change_impact(scored: DataFrame, proposed_rules: RuleSet) -> DataFrame:
    """Rescore with ``proposed_rules`` and aggregate order count, value and loss by current and proposed action."""
    current = scored.withColumnsRenamed(
        {"recommended_action": "current_action", "risk_score": "current_score"}
    )
    return (
        score(current, proposed_rules)
        .groupBy("current_action", col("recommended_action").alias("proposed_action"))
        .agg(
            count("*").alias("orders"),
            money_total("net_amount").alias("net_amount"),
            money_total("loss_amount").alias("loss_amount"),
            F.sum("bad_outcome_flag").alias("bad_orders"),
            expr("avg(risk_score - current_score)").alias("avg_score_change"),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute classification metrics and the financial impact of flagging orders at or above each score threshold."""
    metrics_by_score = scored.groupBy("risk_score").agg(
        expr("count_if(bad_outcome_flag = 1) AS bad"),
        expr("count_if(bad_outcome_flag = 0) AS good"),
        money_total("loss_amount").alias("loss"),
        money_total("net_amount", where=expr("bad_outcome_flag = 0")).alias(
            "good_revenue"
        ),
    )
    # These unpartitioned windows cover only 101 rows, one per possible score.
    cumulative_window = Window.orderBy(desc("risk_score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("bad").over(cumulative_window)
    false_positives = F.sum("good").over(cumulative_window)
    return fill_missing_scores(metrics_by_score).select(
        col("risk_score").alias("threshold"),
        (true_positives + false_positives).alias("flagged_orders"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, F.sum("bad").over(full_window)).alias("recall"),
        safe_divide(false_positives, F.sum("good").over(full_window)).alias(
            "false_positive_rate"
        ),
        F.sum("loss")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("loss_caught"),
        F.sum("good_revenue")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("good_revenue_flagged"),
    )


def signal_effectiveness(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute each signal's lift in bad outcome rate and the impact of removing its points from the score."""
    drops_from_high_band = expr("risk_band = 'High' AND band_without != 'High'")
    signal_metrics = (
        explode_signals(scored, rules)
        .withColumn("score_without", points_to_score("total_points - own_points"))
        .withColumn("band_without", score_to_band("score_without", rules))
        .groupBy("signal_no")
        .agg(
            expr("count_if(own_points > 0) AS fired_orders"),
            expr(
                "avg(bad_outcome_flag) FILTER (WHERE own_points > 0) AS bad_rate_fired"
            ),
            expr(
                "avg(bad_outcome_flag) FILTER (WHERE own_points = 0) AS bad_rate_quiet"
            ),
            expr("count_if(band_without != risk_band) AS band_changes"),
            count_if(drops_from_high_band).alias("high_orders_lost"),
            money_total("loss_amount", where=drops_from_high_band).alias("loss_missed"),
        )
    )
    signals = create_literal_df(
        scored.sparkSession,
        enumerate(REASON_CODES, 1),
        "signal_no int, reason_code string",
    )
    return signals.join(signal_metrics, "signal_no", "left").select(
        "reason_code",
        coalesce_zero("fired_orders").alias("fired_orders"),
        "bad_rate_fired",
        "bad_rate_quiet",
        safe_divide("bad_rate_fired", "bad_rate_quiet").alias("lift"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("band_changes", "high_orders_lost", "loss_missed")
        ),
    )


def signal_combinations(
    scored: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    min_support: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find frequent itemsets of two or more signals that meet ``min_support``, with their outcome metrics.

    Each order's signals are encoded as a bitmask. Grouping by bitmask yields at most 2^13 rows regardless of the
    number of orders, and only those rows are exploded into subsets.
    """
    bit_exprs, name_exprs = [], []
    for index, code in sorted(enumerate(REASON_CODES), key=lambda signal: signal[1]):
        max_value_clause = (
            f" AND signal_values[{index}] = 1" if code in _ALWAYS_PRESENT_CODES else ""
        )
        bit_exprs.append(
            f"if(signal_points[{index}] > 0{max_value_clause}, {1 << index}, 0)"
        )
        name_exprs.append(f"if(bit_get(subset, {index}) = 1, '{code}', NULL)")
    return (
        with_points(scored, rules)
        .groupBy(expr(" + ".join(bit_exprs)).alias("fired"))
        .agg(
            count("*").alias("orders"),
            F.sum("bad_outcome_flag").alias("bad"),
            F.sum("loss_amount").alias("loss"),
        )
        .withColumn("subset", expr("explode(sequence(0, fired))"))
        .where("subset & fired = subset")
        .groupBy("subset")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("bad").alias("bad"),
            money_total("loss").alias("loss_amount"),
        )
        # The empty subset sorts first and matches every order, so its count is the total order count.
        .withColumn("all_orders", expr("first(orders) OVER (ORDER BY subset)"))
        .where(f"bit_count(subset) >= 2 AND orders >= {min_support} * all_orders")
        .selectExpr(
            f"concat_ws('+', {', '.join(name_exprs)}) AS signals",
            "bit_count(subset) AS signal_count",
            "orders",
            "orders / all_orders AS support",
            "bad / orders AS bad_rate",
            "loss_amount",
        )
    )


def analyst_hit_rate(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the reviewed order count, median time to first review and confirmed fraud rate per recommended action."""
    first_reviews = reviews.groupBy("order_id").agg(
        F.min("reviewed_ts").alias("first_review_ts")
    )
    metrics_by_wait = (
        scored.join(
            first_reviews.join(build_order_labels(reviews), "order_id", "left"),
            "order_id",
            "left",
        )
        .groupBy(
            "recommended_action",
            micros_between("order_ts", "first_review_ts").alias("wait"),
        )
        .agg(
            count("*").alias("orders"),
            count("first_review_ts").alias("reviewed_orders"),
            count("label").alias("labelled_orders"),
            total("label").alias("fraud_orders"),
            money_total("loss_amount", where=expr("label = 1")).alias("fraud_loss"),
        )
    )
    metrics_by_wait = materialize(metrics_by_wait, "review-waits")
    return (
        metrics_by_wait.groupBy("recommended_action")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "orders",
                    "reviewed_orders",
                    "labelled_orders",
                    "fraud_orders",
                )
            ),
            safe_divide(F.sum("fraud_orders"), F.sum("labelled_orders")).alias(
                "hit_rate"
            ),
            money_total("fraud_loss").alias("fraud_loss"),
        )
        .join(
            exact_median(metrics_by_wait, "recommended_action", "wait", "orders"),
            "recommended_action",
            "left",
        )
        .withColumn("median_hours", col("median") / (timedelta(hours=1) / MICROSECOND))
        .drop("median")
    )
