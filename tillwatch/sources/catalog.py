"""Flatten JSON product documents into the product catalog."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    when,
)

from tillwatch.functions.text import strip

# JSON fields that can hold a product's ID and category, in order of precedence.
ID_FIELDS = ("product_id", "id", "sku")
CATEGORY_FIELDS = ("category", "product_category")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Random sentinel that won't collide with document content.
_END_SENTINEL = uuid4().hex


def _product_list_sql(parsed_col: str) -> str:
    """Return SQL for the product list in a ``_parse_body`` result; null unless the body is a single valid JSON value."""
    lists = f"coalesce({parsed_col}.lists_{_END_SENTINEL}, {parsed_col}.objects_{_END_SENTINEL}.products)"
    return f"if({parsed_col}.error IS NULL AND string(get(get({lists}, 1), 0)) = '{_END_SENTINEL}', get({lists}, 0), NULL)"


def _parse_body(element_type: str) -> Column:
    # from_json ignores trailing content. To detect it, wrap the body in an array with the sentinel as the next element.
    array_type = f"array<{element_type}>"
    schema = f"lists_{_END_SENTINEL} array<{array_type}>, objects_{_END_SENTINEL} array<struct<products: {array_type}>>, error string"
    wrapped_list = concat(
        lit(f'{{"lists_{_END_SENTINEL}":['), "body", lit(f',["{_END_SENTINEL}"]]}}')
    )
    wrapped_object = concat(
        lit(f'{{"objects_{_END_SENTINEL}":['),
        "body",
        lit(f',{{"products":["{_END_SENTINEL}"]}}]}}'),
    )
    return from_json(
        when(col("body").rlike(r"^\s*+\["), wrapped_list).otherwise(wrapped_object),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _non_empty_field(member: str) -> Column:
    """Return a ``product`` field as a string, or null if missing, null, false, zero or empty. The string '0' is kept."""
    value = f"try_variant_get(product, '$.{member}', 'string')"
    is_string = f"schema_of_variant(try_variant_get(product, '$.{member}')) = 'STRING'"
    is_truthy = f"{value} NOT IN ('false', '0', '0.0', '-0.0', '[]', '{{}}')"
    return expr(f"if({is_truthy} OR {is_string}, nullif({value}, ''), NULL)")


def parse_product_listings(product_docs: DataFrame) -> DataFrame:
    """Return the ``product_id`` and ``category`` of every listed product, including duplicates.

    Each document must be a JSON array of objects, either at the top level or under ``products``. Invalid documents are
    skipped without affecting the others.
    """
    # A duplicate key in one product fails parsing of the entire array, so fall back to parsing products individually.
    products_sql = _product_list_sql("whole")
    fallback_sql = f"transform({_product_list_sql('texts')}, p -> try_parse_json(p))"
    return (
        product_docs.select("body")
        # Parsing costs far more than reading, so spread the documents of a highly compressed file across tasks.
        .hint("rebalance")
        .withColumn("whole", _parse_body("variant"))
        .select(
            "whole",
            when(expr("whole.error IS NOT NULL"), _parse_body("string")).alias("texts"),
        )
        .selectExpr(f"explode(coalesce({products_sql}, {fallback_sql})) AS product")
        # Each document is parsed by a single task; rebalance to clean its products in parallel.
        .hint("rebalance")
        .select(
            # The single-element explode blocks predicate pushdown, which would move ID cleaning before the shuffle.
            explode(array(strip(coalesce(*map(_non_empty_field, ID_FIELDS))))).alias(
                "product_id"
            ),
            strip(
                coalesce(*map(_non_empty_field, CATEGORY_FIELDS), lit("unknown"))
            ).alias("category"),
        )
        .where("product_id IS NOT NULL")
    )


def build_product_catalog(product_docs: DataFrame) -> DataFrame:
    """Return the distinct (``product_id``, ``category``) pairs."""
    return parse_product_listings(product_docs).distinct()
