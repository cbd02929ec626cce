"""Predict at checkout whether an order will be returned to origin (RTO) undelivered."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, pmod, when

from tillwatch.functions.times import timestamp_literal
from tillwatch.models.logistic import LogisticModel, evaluate_predictions
from tillwatch.operators.joins import lookup
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize

# Maps each feature name to the entity column whose return history it encodes.
_TARGET_ENCODED_COLUMNS = {"user_lift": "user_id", "pincode_lift": "shipping_pincode"}
_ORDER_COLUMNS = (
    "cod_flag",
    "coupon_used_flag",
    "net_amount",
    "days_since_signup",
    "city_tier",
)
_FEATURES = (
    "cod_flag",
    *_TARGET_ENCODED_COLUMNS,
    *(f"cod_flag * {lift}" for lift in _TARGET_ENCODED_COLUMNS),
    "coupon_used_flag",
    "int(user_id IS NULL)",
    "int(days_since_signup <= 7)",
    "if(city_tier = 1, 1, 0)",
    "if(city_tier = 3, 1, 0)",
    "log1p(greatest(net_amount, 0)) / 4",
)

_NUM_FOLDS = 5
_INFERENCE_FOLD = _NUM_FOLDS

# Pseudocount added to both observed and expected returns, to smooth the encoding of entities with little history.
_PRIOR_RETURNS = 1.0


def _fit_target_encoding(training: DataFrame, entity: str) -> DataFrame:
    """Compute ``lifts`` per entity: for each fold, the out-of-fold log ratio of observed to expected returns.

    Excluding an order's own fold prevents target leakage. New orders use ``_INFERENCE_FOLD``, which includes all folds.
    """

    def out_of_fold_sum(fold: int, column: str) -> str:
        return f"(sum(if(fold = {fold}, 0, {column})) + {_PRIOR_RETURNS}D)"

    lifts = [
        expr(
            f"ln({out_of_fold_sum(fold, 'rto_flag')} / {out_of_fold_sum(fold, 'expected')})"
        )
        for fold in range(_NUM_FOLDS + 1)
    ]
    return (
        training.where(f"{entity} IS NOT NULL")
        .groupBy(entity)
        .agg(array(*lifts).alias("lifts"))
    )


def _with_target_encodings(orders: DataFrame, output: Output) -> DataFrame:
    for name, entity in _TARGET_ENCODED_COLUMNS.items():
        orders = lookup(orders, output.read(f"return_{name}"), entity)
        orders = orders.withColumn(name, expr("coalesce(lifts[fold], 0)")).drop("lifts")
    return orders


def train(orders: DataFrame, output: Output, max_examples: int = 2_000_000) -> None:
    """Train on orders with account columns and ``rto_flag``, and publish the model and its target encodings.

    The encodings use all orders. The few coefficients are fitted on a hash sample of up to roughly ``max_examples`` rows.
    """
    base_rates = dict(orders.groupBy("cod_flag").agg(avg("rto_flag")).collect())
    expected_rate = when(col("cod_flag") == 1, base_rates.get(1, 0.0)).otherwise(
        base_rates.get(0, 0.0)
    )
    training = orders.withColumns(
        {"expected": expected_rate, "fold": pmod(F.hash("order_id"), lit(_NUM_FOLDS))}
    )
    output.publish_all(
        {
            f"return_{name}": partial(_fit_target_encoding, training, entity)
            for name, entity in _TARGET_ENCODED_COLUMNS.items()
        }
    )
    sampled = training.where(
        f"pmod(xxhash64(order_id), {orders.count() // max_examples + 1}) = 0"
    )
    examples = _with_target_encodings(sampled, output).withColumnRenamed(
        "rto_flag", "label"
    )
    LogisticModel.fit(
        examples, _FEATURES, penalty=0.0002, tolerance=1e-6, merge=False
    ).save(output, "return_model")


def predict(orders: DataFrame, output: Output) -> DataFrame:
    """Add ``rto_probability`` using the model published by ``train``."""
    encoded = _with_target_encodings(
        orders.withColumn("fold", lit(_INFERENCE_FOLD)), output
    )
    probability = LogisticModel.load(output, "return_model").probability()
    return encoded.select(*orders.columns, probability.alias("rto_probability"))


def train_and_predict(orders: DataFrame, cutoff: date, output: Output) -> DataFrame:
    """Train on orders before the cutoff, predict on the rest, and publish the predictions and holdout metrics."""
    columns = (
        "order_id",
        "order_ts",
        "rto_flag",
        *_TARGET_ENCODED_COLUMNS.values(),
        *_ORDER_COLUMNS,
    )
    orders = materialize(orders.select(*columns), "checkouts")
    train(orders.where(col("order_ts") < timestamp_literal(cutoff)), output)
    holdout = predict(
        orders.where(col("order_ts") >= timestamp_literal(cutoff)), output
    )
    holdout = holdout.select("order_id", "cod_flag", "rto_flag", "rto_probability")
    predictions = output.publish("return_predictions", holdout)
    output.publish(
        "return_model_quality",
        evaluate_predictions(predictions, "rto_flag", ["rto_probability", "cod_flag"]),
    )
    return predictions
