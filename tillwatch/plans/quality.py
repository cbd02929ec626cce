"""Order export ingestion and data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports import quality
from tillwatch.risk.enrichment import with_coupons
from tillwatch.risk.fact import scored_orders
from tillwatch.sources import order_exports
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop


def order_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest order exports with schema drift into one typed table, and quarantine invalid records."""
    return order_exports.ingest_order_files(
        Shop.from_parquet(spark, data_dir).order_files, Output(spark, out_dir)
    )


def order_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order export's header drift and the number of values replaced by defaults."""
    return order_exports.audit_order_files(
        Shop.from_parquet(spark, data_dir).order_files
    )


def raw_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns for missing, blank, padded and inconsistently cased values."""
    return quality.profile_defects(Shop.from_parquet(spark, data_dir))


def join_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each join that builds the order table for rows with a missing join key, no match or multiple matches."""
    return quality.audit_join_integrity(Shop.from_parquet(spark, data_dir))


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose quantity, payment failures or refunds are inflated by duplicate rows."""
    return quality.repeated_row_impact(Shop.from_parquet(spark, data_dir))


def fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-publish checks on the scored orders and on a join of the raw tables without deduplication."""
    shop = Shop.from_parquet(spark, data_dir)
    return quality.build_validation_report(
        with_coupons(scored_orders(shop, carry=["coupon_id"]), shop.coupons), shop
    )
