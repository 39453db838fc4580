"""How likely an order is to arrive late, estimated at its purchase from earlier orders alone.

The estimate starts from the share of late deliveries among orders that were promised as far
ahead. It is then raised or lowered by how the order's sellers and its route (from seller
state to customer state) fared against such estimates before. All experience is kept as
running sums by month: a delivery counts from the month after it on, for every later order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Promises are grouped by this many days, up to the longest.
BAND_DAYS, LONGEST_PROMISE = 3, 90
#: Weight of the general late share against a band's own orders.
BAND_PRIOR = 30
#: Weight, in expected late orders, of "as expected" against the experience with a seller or route.
FACTOR_PRIOR = 10


def _experience(asked: DataFrame, outcomes: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Per combination of `keys` and month in `asked`, the `sums` of all outcomes known before that month."""
    added = outcomes.groupBy(*keys, F.col("known_from").alias("order_month")).agg(*[F.sum(c).alias(c) for c in sums])
    wanted = asked.select(*keys, "order_month").distinct().withColumn("wanted", F.lit(1))
    months = added.unionByName(wanted, allowMissingColumns=True).groupBy(*keys, "order_month").agg(*[F.sum(c).alias(c) for c in ("wanted", *sums)])
    so_far = Window.partitionBy(*keys).orderBy("order_month")
    return months.select(*keys, "order_month", "wanted", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums]).where("wanted > 0").drop("wanted")


def purchases(stg_orders: DataFrame) -> DataFrame:
    """One row per order with a purchase time: month, customer, how far ahead delivery was promised (`band`),
    and, once delivered, `late` and the month from which on this is known.

    Of an order listed several times, the latest purchase counts, and its first delivery.
    """
    first_delivery = F.min("order_delivered_customer_at").alias("delivered_at")
    latest = F.max(F.struct("order_purchase_at", "order_estimated_delivery_at", "customer_id")).alias("o")
    orders = stg_orders.where("order_purchase_at is not null").groupBy("order_id").agg(latest, first_delivery).select("order_id", "o.*", "delivered_at")
    ahead = F.datediff("order_estimated_delivery_at", "order_purchase_at")
    return orders.select(
        "order_id",
        "customer_id",
        F.trunc("order_purchase_at", "month").alias("order_month"),
        F.coalesce(F.floor(F.greatest(F.lit(0), F.least(ahead, F.lit(LONGEST_PROMISE))) / BAND_DAYS), F.lit(-1)).alias("band"),
        F.when(F.col("delivered_at") > F.col("order_estimated_delivery_at"), 1).when(F.col("delivered_at").isNotNull(), 0).alias("late"),
        F.add_months(F.trunc("delivered_at", "month"), 1).alias("known_from"),
    )


def promise_risk(orders: DataFrame) -> DataFrame:
    """`orders` with `expected`, the late share of orders promised as far ahead; NULL before anything was delivered."""
    outcomes = orders.where("late is not null").select("band", "known_from", "late", F.lit(1).alias("orders"))
    overall = _experience(orders.select("order_month"), outcomes, [], ["late", "orders"]).select(
        "order_month", F.try_divide("late", "orders").alias("share")
    )
    bands = _experience(orders, outcomes, ["band"], ["late", "orders"]).join(overall, "order_month")
    expected = (F.col("late") + BAND_PRIOR * F.col("share")) / (F.col("orders") + BAND_PRIOR)
    # Months of the calendar times bands of promised days.
    return orders.join(F.broadcast(bands.select("order_month", "band", expected.alias("expected"))), ["order_month", "band"])


def _factor(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How many late orders there were for each expected one, per `keys` and month; 1 without experience."""
    known = rows.where("late is not null and expected is not null")
    ratio = (F.col("late") + FACTOR_PRIOR) / (F.col("expected") + FACTOR_PRIOR)
    return _experience(rows, known, keys, ["late", "expected"]).select(*keys, "order_month", ratio.alias("factor"))


def late_delivery_risk(stg_orders: DataFrame, stg_order_items: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """`late_risk` (0 to 1) per order with a purchase time: the probability that it arrives after the promised time.

    NULL only if nothing had been delivered before the order's month. Orders without items,
    or of unknown sellers or customers, are judged by what is known of them.
    """
    orders = promise_risk(purchases(stg_orders))
    customers = dim_customers.groupBy("customer_id").agg(F.upper(F.max("customer_state")).alias("customer_state"))
    sellers = dim_sellers.groupBy("seller_id").agg(F.upper(F.max("seller_state")).alias("seller_state"))
    sold = stg_order_items.where("seller_id is not null").select("order_id", "seller_id").distinct().join(sellers, "seller_id", "left")
    parts = orders.join(customers, "customer_id", "left").join(sold, "order_id")
    parts = parts.select("order_id", "order_month", "seller_id", "seller_state", "customer_state", "known_from", "late", "expected")

    def factors(keys: list[str], name: str) -> DataFrame:
        return _factor(parts.dropna(subset=keys), keys).withColumnRenamed("factor", name)

    route = ["seller_state", "customer_state"]
    judged = parts.join(factors(["seller_id"], "by_seller"), ["seller_id", "order_month"], "left").join(factors(route, "by_route"), [*route, "order_month"], "left")
    factor: Column = F.coalesce("by_seller", F.lit(1.0)) * F.coalesce("by_route", F.lit(1.0))
    per_order = judged.groupBy("order_id").agg(F.avg(factor).alias("factor"))
    risk = F.least(F.lit(1.0), F.col("expected") * F.coalesce("factor", F.lit(1.0)))
    return orders.join(per_order, "order_id", "left").select("order_id", "order_month", F.when(F.col("expected").isNotNull(), risk).alias("late_risk"))
