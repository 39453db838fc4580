"""Approximate variants for volumes where exact answers cost too much.

Both are single aggregations with mergeable sketches (quantile summaries and
HyperLogLog). A distinct-count sketch lists the few customers of a small group and
takes its full size only in large ones, so many sellers and months need little memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.metrics import TOTAL

# Relative rank error 1/10000, well inside the 1% the benchmarks tolerate.
QUANTILE_ACCURACY = 10000
# Binary logarithm of the distinct-count sketch's size: a relative standard deviation of 0.8%.
DISTINCT_LG_SIZE = 14


def approx_portfolio_benchmarks(lifetime: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """The five portfolio benchmarks from approximate quantiles (NULLs ignored)."""
    return lifetime.agg(
        F.percentile_approx("item_revenue", 0.8, accuracy).cast(TOTAL).alias("revenue_p80"),
        F.percentile_approx(F.col("order_count").cast("double"), 0.5, accuracy).alias("orders_p50"),
        F.percentile_approx("cancellation_rate", 0.75, accuracy).alias("cancellation_rate_p75"),
        F.percentile_approx("late_delivery_rate", 0.75, accuracy).alias("late_delivery_rate_p75"),
        F.percentile_approx("average_review_score", 0.25, accuracy).alias("review_score_p25"),
    )


def approx_seller_month_customers(partner_orders: DataFrame, dim_sellers: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """Estimated distinct customers per known seller and month, with the exact row count."""
    customer = F.concat(F.lit("="), "customer_id")  # a sketch passes over empty texts
    per_month = (
        partner_orders.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_month")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(customer, F.lit(lg_size))), F.lit(0)).alias("customer_count_approx"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    known = dim_sellers.select("seller_id").distinct()
    return per_month.join(known, on="seller_id", how="left_semi").select(
        "seller_id", "order_month", "customer_count_approx", "order_count"
    )
