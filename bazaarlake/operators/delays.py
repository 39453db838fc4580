"""Where deliveries run late, and what buyers complain about besides delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}]+"
LOW_SCORE = 2


def late_delivery_routes(
    partner_orders: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Delivered seller-orders by seller state and customer state, with their late ones by cause.

    A late seller-order is a late handover if the carrier received it after the
    shipping limit of one of the seller's items in it, and late in transit if not.
    States are NULL for unknown sellers and customers. Rows are summed per seller
    before the sellers are joined, so a seller with a large share of all orders is
    no hot key.
    """
    delivered = partner_orders.where("is_delivered = 1").select("seller_id", "order_id", "customer_id", "is_late", "delivery_days")
    handed_over = stg_orders.groupBy("order_id", "customer_id").agg(F.max("order_delivered_carrier_at").alias("handed_over_at"))
    due = stg_order_items.groupBy("order_id", F.col("seller_id").alias("due_seller")).agg(F.min("shipping_limit_at").alias("due_at"))
    timed = (
        delivered.join(handed_over, ["order_id", "customer_id"], "left")
        .join(due.withColumnRenamed("order_id", "due_order"), (F.col("order_id") == F.col("due_order")) & F.col("seller_id").eqNullSafe(F.col("due_seller")), "left")
    )
    customers = dim_customers.groupBy("customer_id").agg(F.max("customer_state").alias("customer_state"))
    sellers = dim_sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    late, after_due = F.col("is_late") == 1, F.coalesce(F.col("handed_over_at") > F.col("due_at"), F.lit(False))
    per_seller = timed.join(customers, "customer_id", "left").groupBy("seller_id", "customer_state").agg(
        F.count("*").alias("delivered"),
        F.count_if(late).alias("late"),
        F.sum("delivery_days").alias("days"),
        F.count("delivery_days").alias("timed"),
        F.count_if(late & after_due).alias("handover"),
        F.count_if(late & F.col("handed_over_at").isNotNull() & ~after_due).alias("transit"),
    )
    return per_seller.join(sellers, "seller_id", "left").groupBy("seller_state", "customer_state").agg(
        F.sum("delivered").alias("delivered_orders"),
        F.sum("late").alias("late_orders"),
        (F.sum("late") / F.sum("delivered")).alias("late_delivery_rate"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("average_delivery_days"),
        F.sum("handover").alias("late_handover_orders"),
        F.sum("transit").alias("late_transit_orders"),
    )


def complaint_terms(stg_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """For each word of the review texts, how many low and other reviews hold it, by delivery status.

    Repeated reviews count once, and so does a word that a review repeats. An order
    listed several times is late if any delivered listing is.
    """
    delivered_at = F.col("order_delivered_customer_at")
    rank = F.when(delivered_at > F.col("order_estimated_delivery_at"), 2).when(delivered_at.isNotNull(), 1)
    statuses = stg_orders.where("order_status = 'delivered'").groupBy("order_id").agg(F.max(rank).alias("rank"))
    status = F.when(F.col("rank") == 2, "Late").when(F.col("rank") == 1, "On time").otherwise("Unknown")
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = stg_reviews.dropDuplicates(["review_id", "order_id"]).select(
        "order_id", "review_score", F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words")
    )
    counted = (
        words.where(F.size("words") > 0)
        .join(statuses, "order_id", "left")
        .select(status.alias("delivery_status"), "review_score", F.explode("words").alias("word"))
        .groupBy("delivery_status", "word")
        .agg(F.count_if(F.col("review_score") <= LOW_SCORE).alias("low_reviews"), F.count_if(F.col("review_score") > LOW_SCORE).alias("other_reviews"))
    )
    return counted.withColumn("low_review_share", F.try_divide("low_reviews", F.col("low_reviews") + F.col("other_reviews")))
