"""Reconcile orders against their payments, shipments and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import MONEY_TOTAL_TYPE
from tillwatch.functions.text import normalize_text
from tillwatch.operators.versions import keep_latest_version
from tillwatch.risk.cleaning import CASH_ON_DELIVERY, is_order_cancelled

# Maps each exception type to SQL for (condition, amount at risk). ``paid`` and ``refunded`` sum the non-null amounts.
EXCEPTION_RULES = {
    "OVERCHARGED": ("paid > due", "paid - due"),
    "SHIPPED_UNPAID": (
        "shipped AND prepaid AND paid_rows = 0 AND (due > 0 OR due IS NULL)",
        "due",
    ),
    "SHIPPED_UNDERPAID": (
        "shipped AND prepaid AND paid_rows > 0 AND paid_unknown = 0 AND paid < due",
        "due - paid",
    ),
    "SHIPPED_CANCELLED": ("shipped AND cancelled AND (due > 0 OR due IS NULL)", "due"),
    "REFUND_ABOVE_VALUE": (
        "refunded > due AND refunded > paid AND paid_unknown + refunded_unknown = 0",
        "refunded - greatest(due, paid)",
    ),
    "UNKNOWN_ORDER_VALUE": (
        "due IS NULL AND (shipped OR paid_rows + refunded_rows > 0)",
        "NULL",
    ),
    "UNKNOWN_PAYMENT_AMOUNT": ("paid_unknown > 0", "NULL"),
    "UNKNOWN_REFUND_AMOUNT": ("refunded_unknown > 0", "NULL"),
}


def _join_transfer_totals(
    orders: DataFrame, transfers: DataFrame, key: str, amount: str, name: str
) -> DataFrame:
    agg_exprs = (
        f"sum({amount}) AS {name}",
        f"count(*) AS {name}_rows",
        f"count_if({amount} IS NULL) AS {name}_unknown",
    )
    totals = (
        transfers.select(key, "order_id", amount)
        .distinct()
        .groupBy("order_id")
        .agg(*map(expr, agg_exprs))
    )
    return orders.join(totals, "order_id", "left").fillna(0, totals.columns[1:])


def money_exceptions(
    raw_orders: DataFrame, payments: DataFrame, shipments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return one row per order (latest version) and exception, with the ``amount`` at risk, or null if unknown.

    Reconciliation tracks actual money movement. Unlike the risk signals, it therefore matches statuses and the payment
    method exactly, deduplicates rows, and reports a null amount as a separate exception instead of treating it as 0.
    """
    charges = payments.where(normalize_text("payment_status") == "success")
    payouts = refunds.where(normalize_text("refund_status") == "paid_out")
    checks = [
        (lit(name), expr(condition), expr(amount).cast(MONEY_TOTAL_TYPE))
        for name, (condition, amount) in EXCEPTION_RULES.items()
    ]
    derived_columns = {
        "due": expr("if(net_amount < 0, 0, net_amount)"),
        "prepaid": ~normalize_text("payment_method").isin(CASH_ON_DELIVERY, ""),
        "cancelled": is_order_cancelled(),
    }
    return (
        keep_latest_version(raw_orders, "order_id", "order_ts")
        .withColumns(derived_columns)
        .transform(_join_transfer_totals, charges, "payment_id", "amount", "paid")
        .transform(
            _join_transfer_totals, payouts, "refund_id", "refund_amount", "refunded"
        )
        .join(
            shipments.selectExpr("order_id", "true AS shipped").distinct(),
            "order_id",
            "left",
        )
        .select(
            "order_id", "user_id", stack_rows(["exception", "holds", "amount"], checks)
        )
        .where("holds")
        .drop("holds")
    )
