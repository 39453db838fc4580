"""Runnable jobs: each takes a SparkSession and the folder holding the eight
source tables as Parquet (`<folder>/<table>.parquet`) and returns a DataFrame.

Models are composed lazily; jobs that must write (warehouse builds, exports)
write under a fresh folder in the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.operators import approx, audits, delays, followup, insights, late_risk, like_for_like, partners, quality
from bazaarlake.plans.warehouse import Warehouse, build_warehouse, open_warehouse
from bazaarlake.plans.workspace import new_work_dir
from bazaarlake.sources import export, landing
from bazaarlake.sources.tables import read_source_tables
from bazaarlake.streaming import marketplace_streams as streams


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """All models over the source tables in `folder`, nothing materialized."""
    return Warehouse(spark, read_source_tables(spark, folder))


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse written to a fresh build folder and opened from it, so checks
    scan stored tables instead of recomputing each model's lineage."""
    raw = read_source_tables(spark, folder)
    out = new_work_dir(spark, "build")
    build_warehouse(Warehouse(spark, raw), out)
    return open_warehouse(spark, raw, out)


# staging
def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_order_items")


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_payments")


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_reviews")


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_customers")


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_sellers")


def stg_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_category_translation")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("stg_products")


# star schema
def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("dim_customers")


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("dim_sellers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("dim_products")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("fact_order_items")


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("fact_payments")


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("fact_reviews")


# seller analytics
def reviews_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("reviews_by_order")


def partner_order_performance(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("partner_order_performance")


def partner_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("partner_monthly_performance")


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return partners.revenue_growth_report(warehouse(spark, folder).table("partner_monthly_performance"))


def partner_lifetime_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("partner_lifetime_metrics")


def portfolio_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("portfolio_benchmarks")


def partner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("partner_scorecard")


def partner_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).table("partner_kpi_summary")


# insight reports
def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return insights.executive_kpis(warehouse(spark, folder).table("partner_kpi_summary"))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_concentration(warehouse(spark, folder).table("partner_scorecard"))


def top_decile_partners(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_decile_partners(warehouse(spark, folder).table("partner_scorecard"))


def delivery_experience(spark: SparkSession, folder: str) -> DataFrame:
    return insights.delivery_experience(warehouse(spark, folder).table("partner_order_performance"))


def delivery_experience_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.delivery_experience_by_month(warehouse(spark, folder).table("partner_order_performance"))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.segment_distribution(warehouse(spark, folder).table("partner_scorecard"))


def monthly_portfolio_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_portfolio_trend(warehouse(spark, folder).table("partner_monthly_performance"))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return insights.category_revenue_by_month(wh.table("fact_order_items"), wh.table("dim_products"), wh.table("partner_order_performance"))


def at_risk_partner_queue(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return insights.at_risk_partner_queue(wh.table("partner_scorecard"), wh.table("portfolio_benchmarks"))


def repeat_customers_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return insights.repeat_customers_by_seller(
        wh.table("partner_order_performance"), wh.table("dim_customers"), wh.table("dim_sellers")
    )


def reviews_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return insights.reviews_before_purchase(wh.table("stg_reviews"), wh.table("stg_orders"))


# data quality
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(built_warehouse(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(built_warehouse(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(built_warehouse(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(warehouse(spark, folder).table("partner_scorecard"))


def check_non_negative_payments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative_payments(warehouse(spark, folder).table("fact_payments"))


def check_review_before_order_budget(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_review_before_order_budget(warehouse(spark, folder).table("fact_reviews"))


def check_rates_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rates_in_range(warehouse(spark, folder).table("partner_monthly_performance"))


def check_revenue_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return quality.check_revenue_reconciles(wh.table("fact_order_items"), wh.table("partner_order_performance"))


def profile_review_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_review_id_reuse(warehouse(spark, folder).table("stg_reviews"))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_gate(built_warehouse(spark, folder))


# landing layout
def partition_by_order_month(spark: SparkSession, folder: str) -> DataFrame:
    return landing.partition_by_order_month(
        read_source_tables(spark, folder, ["shop_orders", "order_items", "payments", "reviews"])
    )


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landing.orphan_child_rows(
        read_source_tables(spark, folder, ["shop_orders", "order_items", "payments", "reviews"])
    )


# approximate variants
def approx_portfolio_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_portfolio_benchmarks(warehouse(spark, folder).table("partner_lifetime_metrics"))


def approx_seller_month_customers(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return approx.approx_seller_month_customers(wh.table("partner_order_performance"), wh.table("dim_sellers"))


# writing jobs
def build_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eleven mart and analytics tables to a fresh build folder; row counts."""
    out = new_work_dir(spark, "build")
    return build_warehouse(warehouse(spark, folder), out)


def export_partner_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three dashboard tables as CSV to a fresh folder; row counts."""
    wh = warehouse(spark, folder)
    tables = {name: wh.table(name) for name in export.DASHBOARD_TABLES}
    return export.export_partner_dashboard(spark, tables, new_work_dir(spark, "exports"))


# streaming
def _table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table as a stream; it may be one Parquet file or a folder of them.

    A plain path must be a folder for a stream, but a pattern may match either.
    """
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    return spark.readStream.schema(schema).parquet(f"{folder}/{{{table}}}.parquet")


def stream_order_items_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the item export into a raw table by order month; rows per month."""
    work = new_work_dir(spark, "stream_items")
    q = streams.stream_order_items_to_raw(
        _table_stream(spark, folder, "order_items"),
        spark.read.parquet(f"{folder}/shop_orders.parquet"),
        f"{work}/items",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return streams.raw_item_month_counts(streams.raw_items(spark, f"{work}/items"))


def stream_seller_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running seller-month item totals from the item stream."""
    work = new_work_dir(spark, "stream_revenue")
    q = streams.stream_seller_month_revenue(
        _table_stream(spark, folder, "order_items"),
        spark.read.parquet(f"{folder}/shop_orders.parquet"),
        f"{work}/result",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id from the order stream."""
    work = new_work_dir(spark, "stream_orders")
    q = streams.stream_dedup_orders(_table_stream(spark, folder, "shop_orders"), f"{work}/result", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_review_score_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review figures from the review stream."""
    work = new_work_dir(spark, "stream_reviews")
    q = streams.stream_review_score_daily(_table_stream(spark, folder, "reviews"), f"{work}/result", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/result")


# delays
def late_delivery_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries by seller state and customer state, with their causes."""
    names = ("partner_order_performance", "stg_orders", "stg_order_items", "dim_sellers", "dim_customers")
    return delays.late_delivery_routes(*map(warehouse(spark, folder).table, names))


def like_for_like_partner_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers' late deliveries and low reviews against those of like orders everywhere."""
    names = ("partner_order_performance", "stg_order_items", "dim_customers", "dim_products")
    return like_for_like.like_for_like_rates(*map(warehouse(spark, folder).table, names))


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of low and other reviews, by delivery status."""
    wh = warehouse(spark, folder)
    return delays.complaint_terms(wh.table("stg_reviews"), wh.table("stg_orders"))


def at_risk_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sellers improve after they enter the weekly at-risk queue."""
    wh = warehouse(spark, folder)
    # The seller-orders are read for the weekly rates and again for what followed.
    return followup.at_risk_followup(wh.shared("partner_order_performance"), wh.table("dim_sellers"), wh.min_orders_for_risk)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The probability, at purchase, that each order arrives after its promised date."""
    names = ("stg_orders", "stg_order_items", "dim_customers", "dim_sellers")
    return late_risk.late_delivery_risk(*map(warehouse(spark, folder).table, names))


# audits
def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against item price plus freight, per known order."""
    wh = warehouse(spark, folder)
    return audits.payment_reconciliation(wh.table("stg_orders"), wh.table("stg_order_items"), wh.table("stg_payments"))


def seller_delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Median, upper-quartile and longest delivery days per seller and month."""
    wh = warehouse(spark, folder)
    return audits.seller_delivery_lead_time(wh.table("partner_order_performance"), wh.table("dim_sellers"))
