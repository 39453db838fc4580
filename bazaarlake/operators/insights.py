"""Insight reports over the seller analytics tables.

Aggregations here run at seller, seller-month or segment grain. Percentages
are rounded exactly (see `bazaarlake.functions.metrics`). Ranking of sellers
uses the range-partitioned row number in `ranking`, never a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions.metrics import (
    TOTAL,
    percent_of_counts,
    percent_of_money,
    round2,
    safe_ratio,
)
from bazaarlake.operators.partners import SEGMENTS
from bazaarlake.operators.ranking import global_row_number


def executive_kpis(kpi_summary: DataFrame) -> DataFrame:
    """The portfolio summary row, unchanged, for the executive KPI cards."""
    return kpi_summary


def _top_decile_count(n: F.Column) -> F.Column:
    """ceil(0.10 * n) in integer arithmetic."""
    return F.call_function("div", n + F.lit(9), F.lit(10))


def ranked_by_revenue(scorecard: DataFrame) -> DataFrame:
    """Sellers numbered 1..n by revenue descending, ties by seller_id, with n,
    k = ceil(n / 10) and the revenue of all sellers alongside."""
    ranked = global_row_number(
        scorecard.select("seller_id", "item_revenue", "partner_segment"),
        [F.col("item_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()],
        name="revenue_rank",
    )
    totals = scorecard.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("item_revenue").cast(TOTAL).alias("_total_revenue"),
    ).withColumn("_k", _top_decile_count(F.col("_n")))
    return ranked.crossJoin(F.broadcast(totals))  # one row by construction


def revenue_concentration(scorecard: DataFrame) -> DataFrame:
    """Percentage of seller revenue earned by the top ten percent of sellers."""
    top = (
        ranked_by_revenue(scorecard)
        .where(F.col("revenue_rank") <= F.col("_k"))
        .agg(F.sum("item_revenue").cast(TOTAL).alias("_top"))
    )
    totals = scorecard.agg(F.sum("item_revenue").cast(TOTAL).alias("_total"))
    return top.crossJoin(totals).select(
        percent_of_money(F.col("_top"), F.col("_total")).alias("top_10_percent_partner_revenue_share")
    )


def top_decile_partners(scorecard: DataFrame) -> DataFrame:
    """The top ten percent of sellers by revenue with rank, segment and revenue share."""
    ranked = ranked_by_revenue(scorecard).where(F.col("revenue_rank") <= F.col("_k"))
    return ranked.select(
        "seller_id",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        "item_revenue",
        "partner_segment",
        safe_ratio(F.col("item_revenue") * F.lit(100), F.col("_total_revenue")).alias("revenue_share_percentage"),
    )


def _delivery_status() -> F.Column:
    late = F.col("is_late")
    return F.when(late == 1, "Late").when(late == 0, "On time").when(late.isNull(), "Unknown")


def delivery_experience(partner_orders: DataFrame) -> DataFrame:
    """Reviews of delivered seller-orders split into Late, On time and Unknown."""
    delivered = partner_orders.where(F.col("is_delivered") == 1)
    g = delivered.groupBy(_delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("partner_orders"),
        F.avg("review_score").alias("_score"),
        F.sum("is_low_review").alias("_low"),
    )
    return g.select(
        "delivery_status",
        "partner_orders",
        round2(F.col("_score")).alias("average_review_score"),
        percent_of_counts(F.col("_low"), F.col("partner_orders")).alias("low_review_percentage"),
    ).orderBy(F.col("delivery_status").asc_nulls_last())


def delivery_experience_by_month(partner_orders: DataFrame) -> DataFrame:
    """The delivery experience split per order month, unrounded."""
    delivered = partner_orders.where(F.col("is_delivered") == 1)
    g = delivered.groupBy("order_month", _delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("partner_orders"),
        F.avg("review_score").alias("average_review_score"),
        F.sum("is_low_review").alias("_low"),
    )
    return g.select(
        "order_month",
        "delivery_status",
        "partner_orders",
        "average_review_score",
        ((F.col("_low") * F.lit(100)).cast("double") / F.col("partner_orders").cast("double")).alias(
            "low_review_percentage"
        ),
    )


def segment_distribution(scorecard: DataFrame) -> DataFrame:
    """Sellers, revenue, revenue share, mean late percentage and mean score per segment.

    The share's denominator is a window over the aggregated rows, at most one per
    segment, so the unpartitioned window holds a handful of rows.
    """
    g = scorecard.groupBy("partner_segment").agg(
        F.count(F.lit(1)).alias("partners"),
        F.sum("item_revenue").cast(TOTAL).alias("item_revenue"),
        F.sum("late_delivery_rate").alias("_late_sum"),
        F.count("late_delivery_rate").alias("_late_n"),
        F.avg("average_review_score").alias("_score"),
    )
    total = F.sum("item_revenue").over(Window.partitionBy())
    return (
        g.withColumn("_total", total)
        .select(
            "partner_segment",
            "partners",
            F.round("item_revenue", 2).cast(TOTAL).alias("item_revenue"),
            percent_of_money(F.col("item_revenue"), F.col("_total")).alias("revenue_share_percentage"),
            round2(safe_ratio(F.col("_late_sum") * F.lit(100.0), F.col("_late_n"))).alias(
                "average_late_delivery_percentage"
            ),
            round2(F.col("_score")).alias("average_review_score"),
        )
        .orderBy(F.col("item_revenue").desc_nulls_last())
    )


def monthly_portfolio_trend(monthly: DataFrame) -> DataFrame:
    """Per month: seller-orders, revenue, cancellation and late percentages as
    ratios of sums, and the review score weighted by reviewed orders."""
    g = monthly.groupBy("order_month").agg(
        F.sum("order_count").cast("bigint").alias("partner_orders"),
        F.sum("item_revenue").cast(TOTAL).alias("item_revenue"),
        F.sum("cancelled_orders").alias("_cancelled"),
        F.sum("late_orders").alias("_late"),
        F.sum("delivered_orders").alias("_delivered"),
        F.sum(F.col("average_review_score") * F.col("reviewed_orders")).alias("_score_weight"),
        F.sum("reviewed_orders").alias("_reviewed"),
    )
    return g.select(
        "order_month",
        "partner_orders",
        F.round("item_revenue", 2).cast(TOTAL).alias("item_revenue"),
        percent_of_counts(F.col("_cancelled"), F.col("partner_orders")).alias("cancellation_percentage"),
        percent_of_counts(F.col("_late"), F.col("_delivered")).alias("late_delivery_percentage"),
        round2(safe_ratio(F.col("_score_weight"), F.col("_reviewed"))).alias("weighted_average_review_score"),
    ).orderBy(F.col("order_month").asc_nulls_last())


def at_risk_partner_queue(scorecard: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """At-risk sellers with the benchmarks each one breaches, for follow-up."""
    risky = scorecard.where(F.col("partner_segment") == SEGMENTS[0]).crossJoin(F.broadcast(benchmarks))

    def flag(cond: F.Column) -> F.Column:
        return F.when(cond, 1).otherwise(0).cast("int")

    return risky.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "order_count",
        "item_revenue",
        "cancellation_rate",
        "late_delivery_rate",
        "average_review_score",
        flag(F.col("cancellation_rate") > F.col("cancellation_rate_p75")).alias("cancellation_breach"),
        flag(F.col("late_delivery_rate") > F.col("late_delivery_rate_p75")).alias("late_breach"),
        flag(F.col("average_review_score") < F.col("review_score_p25")).alias("review_breach"),
    )


def reviews_before_purchase(stg_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Distinct reviews created strictly before their order's purchase time."""
    o = stg_orders.select("order_id", "order_status", "order_purchase_at")
    r = stg_reviews.select("review_key", "order_id", "review_creation_at")
    j = r.join(o, on="order_id", how="inner").where(F.col("review_creation_at") < F.col("order_purchase_at"))
    return j.select("review_key", "order_id", "order_status", "order_purchase_at", "review_creation_at").distinct()


def repeat_customers_by_seller(partner_orders: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per known seller: distinct customers by customer_unique_id (a person across
    orders, where customer_id is one per order), how many bought from the seller
    on two or more orders, and that share.

    Orders are counted per (seller, person) first, so partial aggregation absorbs
    a seller with a large share of all orders before the per-seller step.
    """
    people = dim_customers.select("customer_id", "customer_unique_id")
    per_person = (
        partner_orders.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id", "customer_id")
        .join(people, on="customer_id", how="inner")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    per_seller = per_person.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customer_count"),
    )
    known = dim_sellers.select("seller_id").distinct()
    return per_seller.join(known, on="seller_id", how="left_semi").select(
        "seller_id",
        "customer_count",
        "repeat_customer_count",
        safe_ratio(F.col("repeat_customer_count"), F.col("customer_count")).alias("repeat_customer_rate"),
    )


def category_revenue_by_month(items: DataFrame, products: DataFrame, partner_orders: DataFrame) -> DataFrame:
    """Revenue, seller-orders and mean review score by order month and English product category.

    Items are summed per seller-order and category first, so a seller-order's score
    counts once in each category it has items in. Items whose product is missing
    count as 'unknown'; a NULL month is a group of its own.
    """
    category = "product_category_name_english"
    named = items.join(products.select("product_id", category).dropDuplicates(["product_id"]), "product_id", "left")
    keys = ["order_id", "seller_id", "customer_id"]
    sums = named.groupBy(*keys, F.coalesce(category, F.lit("unknown")).alias(category)).agg(F.sum("price").alias("revenue"))
    orders = partner_orders.select(*[F.col(k).alias(f"_{k}") for k in keys], "order_month", "review_score")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return sums.join(orders, same).groupBy("order_month", category).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("item_revenue"),
        F.count(F.lit(1)).alias("partner_orders"),
        F.avg("review_score").alias("average_review_score"),
    )
