"""Order-risk analytics for online shops, built on Apache Spark."""

from tillwatch.risk.fact import enriched_orders, scored_orders
from tillwatch.rules import MEMO_RULES, STANDARD_RULES, RuleSet
from tillwatch.sources.shop import Shop

__all__ = [
    "MEMO_RULES",
    "STANDARD_RULES",
    "RuleSet",
    "Shop",
    "enriched_orders",
    "scored_orders",
]
