"""Audits that complement the seller metrics.

Revenue is measured from order items and never from payments, so payments are
audited separately: per order, what was paid against what the items and freight
cost. Delivery lead times explain late-delivery rates per seller and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.metrics import TOTAL

RECONCILE_TOLERANCE = "0.01"


def payment_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per known order with items or payments: item_total (price + freight),
    payment_total, difference (paid minus owed) and status: 'matched' within a
    cent, 'overpaid', 'underpaid', 'no_payments' or 'no_items'.

    Both sides are summed per order before a full outer join on order_id, so
    each side contributes one row per order; orders missing from the orders
    table are left to the orphan report.
    """
    owed = stg_order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(TOTAL).alias("item_total")
    )
    paid = stg_payments.groupBy("order_id").agg(F.sum("payment_value").cast(TOTAL).alias("payment_total"))
    known = stg_orders.select("order_id").distinct()
    both = owed.join(paid, on="order_id", how="full_outer").join(known, on="order_id", how="left_semi")
    diff = (F.col("payment_total") - F.col("item_total")).cast(TOTAL)
    tol = F.lit(RECONCILE_TOLERANCE).cast(TOTAL)
    status = (
        F.when(F.col("item_total").isNull(), "no_items")
        .when(F.col("payment_total").isNull(), "no_payments")
        .when(F.abs(diff) <= tol, "matched")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return both.select("order_id", "item_total", "payment_total", diff.alias("difference"), status.alias("status"))


def seller_delivery_lead_time(partner_orders: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per known seller and order month, over delivered seller-orders with a delivery
    time: delivered_orders, median and upper-quartile delivery days (exact,
    interpolated) and the longest delivery.

    Delivery days are whole numbers in a narrow range, so the exact percentile's
    per-group buffer (one entry per distinct value) stays small even for a seller
    with a large share of all orders.
    """
    delivered = partner_orders.where((F.col("is_delivered") == 1) & F.col("delivery_days").isNotNull())
    g = delivered.groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile(F.col("delivery_days").cast("double"), F.lit(0.5)).alias("median_delivery_days"),
        F.percentile(F.col("delivery_days").cast("double"), F.lit(0.75)).alias("p75_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"),
    )
    known = dim_sellers.select("seller_id").distinct()
    return g.join(known, on="seller_id", how="left_semi").select(
        "seller_id", "order_month", "delivered_orders", "median_delivery_days", "p75_delivery_days", "max_delivery_days"
    )
