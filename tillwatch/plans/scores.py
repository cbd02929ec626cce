"""Jobs for risk scoring, score explanation and rule evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import publishing, rule_review
from tillwatch.risk import point_in_time, scoring
from tillwatch.risk.cleaning import clean_orders
from tillwatch.risk.enrichment import with_accounts
from tillwatch.risk.fact import scored_orders
from tillwatch.risk.scoring import DECISION_COLUMNS, SCORE_COLUMNS
from tillwatch.rules import MEMO_RULES, STANDARD_RULES, RuleSet
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop

_OUTCOME_COLUMNS = ("loss_amount", "bad_outcome_flag")


def fact_orders_enriched(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Validate and publish the order fact table with all input columns, features, signals and the risk score."""
    fact = publishing.build_validated_fact(Shop.from_parquet(spark, data_dir), rules)
    return Output(spark, out_dir).publish("fact_orders_enriched", fact)


def order_risk_scores(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each order's risk score (0 to 100), risk band and top three reasons."""
    return scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=()).select(
        "order_id", *SCORE_COLUMNS
    )


def order_actions(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the recommended action for each order: allow, monitor, verify or review."""
    scored = scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=())
    return scored.select("order_id", "risk_band", "recommended_action")


def signal_contributions(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Break down each order's score into the points contributed by each signal."""
    return scoring.compute_signal_contributions(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=()), rules
    )


def reason_evidence(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each order's top reasons with the values that triggered them."""
    return scoring.reason_evidence(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, carry=()), rules
    )


def memo_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's score and action under the rules defined in the leadership memo."""
    scored = scored_orders(Shop.from_parquet(spark, data_dir), MEMO_RULES, carry=())
    return scored.select("order_id", *DECISION_COLUMNS)


def rule_change_impact(
    spark: SparkSession, data_dir: str, rules: RuleSet = MEMO_RULES
) -> DataFrame:
    """Compute the orders, value and loss that would move between actions if ``rules`` replaced the standard rules."""
    return rule_review.rule_change_impact(
        scored_orders(Shop.from_parquet(spark, data_dir), carry=_OUTCOME_COLUMNS), rules
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute the workload, false positives and loss caught at every possible score threshold."""
    return rule_review.threshold_sweep(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, _OUTCOME_COLUMNS)
    )


def signal_effectiveness(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Measure how well each signal separates bad outcomes and how many orders would change risk band without it."""
    return rule_review.signal_effectiveness(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, _OUTCOME_COLUMNS),
        rules,
    )


def signal_combinations(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Find frequently co-occurring signals as candidate fraud patterns."""
    return rule_review.signal_combinations(
        scored_orders(Shop.from_parquet(spark, data_dir), rules, _OUTCOME_COLUMNS),
        rules,
    )


def analyst_hit_rate(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute the analyst-confirmed fraud rate and time to review for each recommended action."""
    shop = Shop.from_parquet(spark, data_dir)
    return rule_review.analyst_hit_rate(
        scored_orders(shop, rules, ["order_ts", "loss_amount"]), shop.reviews
    )


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user, device and pincode features as of each order's timestamp."""
    shop = Shop.from_parquet(spark, data_dir)
    orders = with_accounts(clean_orders(shop.orders), shop.users)
    return point_in_time.compute_point_in_time_signals(
        orders, shop.refunds, shop.shipments
    )


def point_in_time_scores(
    spark: SparkSession, data_dir: str, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Backtest by scoring each order without later orders or outcomes, alongside its hindsight score."""
    shop = Shop.from_parquet(spark, data_dir)
    scored = scored_orders(shop, rules, ["order_ts"])
    return point_in_time.compute_point_in_time_scores(
        scored, shop.refunds, shop.shipments, rules
    )
