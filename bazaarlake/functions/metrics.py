"""Column expressions shared by the seller analytics and the insight reports.

Sums of money stay exact decimals until the last step; ratios divide once, as
doubles, and give NULL on a zero or NULL denominator whatever the session's
ANSI setting. Two-place rounding rounds the exact value half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(38,2)"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def round2(value: Column) -> Column:
    """Round a non-negative double to 2 places, halves up, as a double.

    The double is first read as its shortest decimal text (12 places are plenty
    for means and percentages), so 1.005 rounds to 1.01 as the exact value does.
    """
    return F.round(value.cast("decimal(38,12)"), 2).cast("double")


def _half_up_percent(p: Column, q: Column) -> Column:
    """100 * p / q rounded to 2 places, halves up, for non-negative integers p and q.

    floor((20000 p + q) / 2q) is the rounded value in hundredths; integral division
    of decimals is exact, so no binary fraction can move a half either way.
    """
    hundredths = F.call_function("div", p * F.lit(20000) + q, q * F.lit(2))
    return F.when(q != 0, hundredths.cast("double") / F.lit(100.0))


def percent_of_counts(part: Column, whole: Column) -> Column:
    """100 * part / whole for counts, rounded exactly to 2 places; NULL when whole is 0."""
    return _half_up_percent(part.cast("decimal(38,0)"), whole.cast("decimal(38,0)"))


def percent_of_money(part: Column, whole: Column) -> Column:
    """100 * part / whole for non-negative money sums, rounded exactly to 2 places."""
    p = (part.cast(TOTAL) * F.lit(100)).cast("decimal(38,0)")
    q = (whole.cast(TOTAL) * F.lit(100)).cast("decimal(38,0)")
    return _half_up_percent(p, q)


def composite_key(*parts: Column) -> Column:
    """Join key parts with '-'; NULL when any part is NULL, so a broken key stays visible."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)


def partner_measures() -> list[Column]:
    """The thirteen measures over seller-order rows, shared by month and lifetime grains."""
    delivered = F.col("is_delivered") == 1
    return [
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("item_count").cast("bigint").alias("item_count"),
        F.sum("item_revenue").cast(TOTAL).alias("item_revenue"),
        F.sum("freight_value").cast(TOTAL).alias("freight_value"),
        F.sum("customer_value").cast(TOTAL).alias("customer_value"),
        (F.sum("item_revenue").cast("double") / F.count(F.lit(1))).alias("average_order_value"),
        F.sum("is_delivered").cast("bigint").alias("delivered_orders"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_orders"),
        # A delivered row with unknown lateness adds NULL (ignored); other rows add 0.
        F.sum(F.when(delivered, F.col("is_late")).otherwise(F.lit(0))).cast("bigint").alias("late_orders"),
        F.avg(F.col("review_score").cast("double")).alias("average_review_score"),
        F.count("review_score").alias("reviewed_orders"),
        F.sum("is_low_review").cast("bigint").alias("low_review_orders"),
    ]


MEASURE_COLUMNS = [
    "order_count",
    "customer_count",
    "item_count",
    "item_revenue",
    "freight_value",
    "customer_value",
    "average_order_value",
    "delivered_orders",
    "cancelled_orders",
    "late_orders",
    "average_review_score",
    "reviewed_orders",
    "low_review_orders",
]

RATE_COLUMNS = [
    "cancellation_rate",
    "late_delivery_rate",
    "review_coverage_rate",
    "low_review_rate",
]


def partner_rates() -> list[Column]:
    """The four rates, computed from the measures of the same row."""
    return [
        safe_ratio(F.col("cancelled_orders"), F.col("order_count")).alias("cancellation_rate"),
        safe_ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_delivery_rate"),
        safe_ratio(F.col("reviewed_orders"), F.col("order_count")).alias("review_coverage_rate"),
        safe_ratio(F.col("low_review_orders"), F.col("reviewed_orders")).alias("low_review_rate"),
    ]
