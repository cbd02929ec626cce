"""Compute risk signals, points, scores, reason codes and recommended actions from order features.

Rule sets compile to native column expressions, so scoring needs no shuffle and runs in generated code. Points are
fixed-point integers in units of ``1 / POINT_SCALE``: totals often end in exactly .5, and floating-point error from
summing doubles would round those ties inconsistently.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.rules import (
    ACTION_RULES,
    REASON_CODES,
    MAX_SCORE,
    SIGNALS,
    STANDARD_RULES,
    RuleSet,
)

POINT_SCALE = 10**12
REASON_COLUMNS = ("reason_1", "reason_2", "reason_3")
SCORE_COLUMNS = ("risk_score", "risk_band", *REASON_COLUMNS)
DECISION_COLUMNS = (*SCORE_COLUMNS, "recommended_action")
USER_TYPE_SQL = "CASE WHEN user_id IS NULL THEN 'guest' WHEN new_user_flag = 1 THEN 'new' ELSE 'returning' END"

_DERIVED_METADATA = {"derived_by_rules": True}


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _sql_string_array(items: Iterable[str]) -> str:
    return _sql_array(f"'{item}'" for item in items)


def _build_signal_formulas(rules: RuleSet, columns: Collection[str]) -> dict[str, str]:
    """Return the SQL expression for each signal column that can be derived from the given feature columns."""
    failure_steps_sql = _sql_array(f"{step}D" for step in rules.failure_steps)
    is_new_user = f"days_since_signup <= {rules.new_user_days}"
    conditions = {
        "HIGH_DISCOUNT": f"discount_pct >= {rules.high_discount_pct}",
        "COUPON_REPEAT_USER": f"coupon_orders_user >= {rules.repeat_coupon_orders}",
        "COUPON_DEVICE_REUSE": f"coupon_users_per_device >= {rules.device_coupon_users}",
        "NEW_USER": is_new_user,
        "NEW_USER_COUPON": f"{is_new_user} AND coupon_used_flag = 1",
        "HIGH_RTO_PINCODE": (
            f"pincode_rto_rate >= {rules.high_rto_rate} AND pincode_orders_count >= {rules.high_rto_orders}"
        ),
        "VALUE_OUTLIER": f"abs(net_amount_z) >= {rules.outlier_z}",
        "REFUND_HISTORY": f"prior_refunds_count >= {rules.refunded_orders}",
    }
    formulas = {
        **{code: f"if({condition}, 1, 0)" for code, condition in conditions.items()},
        "PAYMENT_FAIL_SPIKE": f"{failure_steps_sql}[int(least(greatest(failed_attempts, 0), {len(rules.failure_steps) - 1}))]",
        "PINCODE_REUSE": _clip_to_unit_interval(
            f"pincode_orders_count / {rules.full_reuse_orders}"
        ),
        "DEVICE_REUSE": _clip_to_unit_interval(
            f"device_orders_count / {rules.full_reuse_orders}"
        ),
    }
    if "device_id" in columns:
        formulas["DEVICE_REUSE"] = (
            f"if(device_id IS NULL, 0D, {formulas['DEVICE_REUSE']})"
        )
    if rules.full_severity_pct:
        formulas["DISCOUNT_SEVERITY"] = _clip_to_unit_interval(
            f"discount_pct / {rules.full_severity_pct}"
        )
    return {
        s.column: formulas[s.code]
        for s in SIGNALS
        if s.code in formulas and s.evidence in columns
    }


def _clip_to_unit_interval(expr: str) -> str:
    return f"least(greatest({expr}, 0D), 1D)"


def with_signals(df: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add a column for each signal whose input feature is present, at order, user, device or pincode grain."""
    formulas = _build_signal_formulas(rules, df.columns)
    # Drop signals derived by a previous rule set so they aren't mistaken for signals supplied with the input.
    stale_columns = [
        field.name
        for field in df.schema
        if field.metadata == _DERIVED_METADATA or field.name in formulas
    ]
    signals = [
        F.expr(formula).alias(name, metadata=_DERIVED_METADATA)
        for name, formula in formulas.items()
    ]
    return df.drop(*stale_columns).select("*", *signals)


def build_signal_value_exprs(rules: RuleSet, columns: Collection[str]) -> list[str]:
    """Return a SQL expression for the value of each signal in ``SIGNALS``, given the available columns.

    If a signal's input feature is missing, fall back to the existing signal column, clipped to [0, 1]. If that column
    is also missing, or its value is null or not a number, the signal defaults to 0.
    """
    fallback_exprs = {
        name: _clip_to_unit_interval(f"nanvl(try_cast({name} AS double), 0D)")
        for name in columns
    }
    exprs_by_column = fallback_exprs | _build_signal_formulas(rules, columns)
    return [exprs_by_column.get(signal.column, "0D") for signal in SIGNALS]


def with_points(orders: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add the ``signal_values`` and ``signal_points`` arrays (in ``SIGNALS`` order) and ``total_points``."""
    values = build_signal_value_exprs(rules, orders.columns)
    points = [
        f"bigint(rint({value} * {rules.weights[code] * POINT_SCALE}D))"
        for code, value in zip(REASON_CODES, values)
    ]
    return orders.selectExpr(
        "*",
        f"CAST({_sql_array(values)} AS array<double>) AS signal_values",
        f"{_sql_array(points)} AS signal_points",
        f"{' + '.join(points)} AS total_points",
    )


def points_to_score(points: str) -> Column:
    """Convert fixed-point total points to a score, rounded half to even and capped at ``MAX_SCORE``."""
    return F.expr(f"int(least(rint(({points}) / {POINT_SCALE}), {MAX_SCORE}))")


def score_to_band(score: str, rules: RuleSet) -> Column:
    return F.expr(
        f"if({score} >= {rules.high_from}, 'High', if({score} >= {rules.medium_from}, 'Medium', 'Low'))"
    )


def _top_reason_columns() -> dict[str, Column]:
    # Encode each signal as an integer sort key (points descending, then index); pmod recovers the index.
    count = len(SIGNALS)
    ranking = f"sort_array({_sql_array(f'{index} - signal_points[{index}] * {count}' for index in range(count))})"
    return {
        name: F.expr(
            f"if({ranking}[{rank}] < 0, {_sql_string_array(REASON_CODES)}[int(pmod({ranking}[{rank}], {count}))], '')"
        )
        for rank, name in enumerate(REASON_COLUMNS)
    }


def recommended_action() -> Column:
    """Return the recommended action based on an order's ``risk_band`` and top three reason codes."""
    branches = []
    for rule in ACTION_RULES:
        conditions = "".join(
            f" AND arrays_overlap({_sql_array(REASON_COLUMNS)}, {_sql_string_array(codes)})"
            for codes in rule.needs
        )
        branches.append(
            f"WHEN risk_band = '{rule.band}'{conditions} THEN '{rule.action}'"
        )
    return F.expr(f"CASE {' '.join(branches)} END")


def score(orders: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add the signal columns, ``risk_score``, ``risk_band``, the top three reason codes and ``recommended_action``.

    Existing results are overwritten, so orders can be rescored with a different rule set.
    """
    return (
        with_points(with_signals(orders, rules), rules)
        .withColumns(
            {"risk_score": points_to_score("total_points"), **_top_reason_columns()}
        )
        .withColumn("risk_band", score_to_band("risk_score", rules))
        .withColumn("recommended_action", recommended_action())
        .drop("signal_values", "signal_points", "total_points")
    )


def explode_signals(
    scored_orders: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return one row per order and signal, with ``signal_no``, ``reason_code``, ``signal_value`` and ``own_points``."""
    return (
        with_points(scored_orders, rules)
        .selectExpr("*", "posexplode_outer(signal_points) AS (_index, own_points)")
        .selectExpr(
            "*",
            "_index + 1 AS signal_no",
            f"{_sql_string_array(REASON_CODES)}[_index] AS reason_code",
            "signal_values[_index] AS signal_value",
        )
        .drop("_index", "signal_values", "signal_points")
    )


def compute_signal_contributions(
    scored_orders: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the value and points of each signal that contributes to an order's score."""
    triggered = explode_signals(scored_orders, rules).where("own_points > 0")
    return triggered.selectExpr(
        "order_id",
        "signal_no",
        "reason_code",
        "signal_value",
        f"own_points / {POINT_SCALE} AS points",
    )


def reason_evidence(
    scored_orders: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return one row per order and top reason code, with its points and the feature that triggered it."""
    evidence_sql = _sql_array(f"double({signal.evidence})" for signal in SIGNALS)
    return (
        with_points(scored_orders, rules)
        .selectExpr(
            "order_id",
            "signal_points",
            f"{evidence_sql} AS evidence",
            f"{_sql_array(REASON_COLUMNS)} AS reasons",
        )
        .selectExpr("*", "posexplode_outer(reasons) AS (slot, reason_code)")
        .where("reason_code != ''")
        .selectExpr(
            "*",
            f"int(array_position({_sql_string_array(REASON_CODES)}, reason_code)) AS signal_no",
        )
        .selectExpr(
            "order_id",
            "slot + 1 AS slot",
            "reason_code",
            f"element_at(signal_points, signal_no) / {POINT_SCALE} AS points",
            f"element_at({_sql_string_array(signal.evidence for signal in SIGNALS)}, signal_no) AS evidence_name",
            "element_at(evidence, signal_no) AS evidence_value",
        )
    )
