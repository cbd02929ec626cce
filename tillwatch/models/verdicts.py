"""Models trained on analyst verdicts: per-order fraud probabilities, refitted signal weights and score calibration."""

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.times import timestamp_literal
from tillwatch.models.logistic import INTERCEPT, LogisticModel, evaluate_predictions
from tillwatch.reports.rule_review import fill_missing_scores
from tillwatch.risk.scoring import build_signal_value_exprs
from tillwatch.rules import REASON_CODES, MAX_SCORE, SIGNALS, STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, materialize_with_metric

# Used alongside the signals: their underlying metrics, and features that down-weight the device shared by all guests.
_FRAUD_FEATURES = (
    f"risk_score / {MAX_SCORE}",
    "coupon_used_flag",
    "refund_flag",
    "rto_flag",
    "cod_flag * rto_flag",
    "pincode_rto_rate",
    "least(discount_pct / 100, 1)",
    "log1p(failed_attempts)",
    "log1p(user_orders_count) / 4",
    "prior_refunds_count / (user_orders_count + 1)",
    "coupon_orders_user / (user_orders_count + 1)",
    "int(user_orders_count = 0)",
    "coupon_used_flag * coupon_device_reuse_flag * int(user_orders_count > 0)",
)


def predict_fraud_probabilities(
    scored: DataFrame, labels: DataFrame, cutoff: date, output: Output
) -> DataFrame:
    """Train on labelled orders before the cutoff and predict ``fraud_probability`` for all orders on or after it.

    Publishes ``fraud_model``, ``fraud_predictions`` and ``fraud_model_quality`` (a comparison with the rule score).
    """
    orders = scored.join(labels.select("order_id", "label"), "order_id", "left")
    features = [
        *(signal.column for signal in SIGNALS if signal.column in scored.columns),
        *_FRAUD_FEATURES,
    ]
    training = orders.where(
        (col("order_ts") < timestamp_literal(cutoff)) & col("label").isNotNull()
    )
    LogisticModel.fit(training, features, penalty=0.001).save(output, "fraud_model")

    probability = (
        LogisticModel.load(output, "fraud_model")
        .probability()
        .alias("fraud_probability")
    )
    holdout = orders.where(col("order_ts") >= timestamp_literal(cutoff))
    predictions = output.publish(
        "fraud_predictions",
        holdout.select("order_id", "risk_score", "label", probability),
    )
    output.publish(
        "fraud_model_quality",
        evaluate_predictions(predictions, "label", ["fraud_probability", "risk_score"]),
    )
    return predictions


def refit_weights(
    scored: DataFrame,
    labels: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit a logistic regression on the verdicts and return each signal's coefficient alongside its current weight.

    All coefficients are null unless both classes are present.
    """
    signal_exprs = [
        f"{expr} AS {code}"
        for code, expr in zip(
            REASON_CODES, build_signal_value_exprs(rules, scored.columns)
        )
    ]
    examples = materialize(
        scored.join(labels, "order_id").selectExpr("label", *signal_exprs),
        "labelled-signals",
    )
    model = LogisticModel.fit(examples, REASON_CODES, penalty)
    coefficients = (
        {**model.coefficients, INTERCEPT: model.intercept} if model.coefficients else {}
    )
    support_exprs = {
        **{code: f"count_if({code} > 0)" for code in REASON_CODES},
        INTERCEPT: "count(*)",
    }
    rows = [
        (
            lit(term),
            lit(rules.weights.get(term)),
            F.expr(count_expr),
            lit(coefficients.get(term)).cast("double"),
        )
        for term, count_expr in support_exprs.items()
    ]
    return examples.select(
        stack_rows(["term", "current_weight", "labelled_orders", "coefficient"], rows)
    )


def calibrate_scores(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Map every score to a probability of confirmed fraud using isotonic regression on the verdicts.

    Scores without verdicts are forward-filled from the nearest lower labelled score, or else use the lowest labelled one.
    """
    by_score = (
        scored.join(labels, "order_id")
        .groupBy("risk_score")
        .agg(
            count("*").alias("labelled_orders"),
            F.sum("label").alias("fraud_orders"),
            avg("label").alias("label"),
        )
    )
    by_score, num_scores = materialize_with_metric(
        by_score, "verdicts-by-score", count("*")
    )
    training = by_score.withColumn("features", col("risk_score").cast("double"))
    if num_scores:
        calibrated = (
            IsotonicRegression(weightCol="labelled_orders")
            .fit(training)
            .transform(training)
        )
    else:
        calibrated = training.withColumn("prediction", col("label"))
    prediction_expr = "if(labelled_orders > 0, prediction, NULL)"
    return fill_missing_scores(calibrated).selectExpr(
        "risk_score",
        "labelled_orders",
        "fraud_orders",
        f"coalesce(max({prediction_expr}) OVER (ORDER BY risk_score), min({prediction_expr}) OVER ()) AS fraud_probability",
    )
