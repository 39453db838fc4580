"""Sellers' late deliveries and low reviews against what their kind of orders brings everywhere.

A seller that ships far, in December, or in a difficult category has more late orders
than others whatever its service. The number to expect of an order is therefore the
product of a factor for its month, one for its customer's state and one for its
category, chosen so that in each month, state and category the expected numbers add up
to those seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["order_month", "customer_state", "category"]
#: How far expected sums may be from the seen ones, relative to them.
TOLERANCE = 5e-5


def _main_categories(stg_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The category of the dearest item of each order and seller, the first by name among equals."""
    named = dim_products.groupBy("product_id").agg(F.min("product_category_name_english").alias("category"))
    priced = F.struct(F.col("price").isNull(), -F.col("price"), F.coalesce("category", F.lit("unknown")).alias("category"))
    items = stg_order_items.join(named, "product_id", "left").groupBy(F.col("order_id").alias("item_order"), F.col("seller_id").alias("item_seller"))
    return items.agg(F.min(priced)["category"].alias("category"))


def expected_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """`rate` for each combination of month, state and category with its `orders` and `bad_orders`.

    The three kinds are scaled to their sums in turn until all fit. They always come to
    fit, since the bad orders seen are themselves numbers with these sums.
    """
    kinds = [pd.factorize(cells[kind], use_na_sentinel=False)[0] for kind in KINDS]
    orders, bad = cells["orders"].to_numpy(float), cells["bad_orders"].to_numpy(float)
    seen = [np.bincount(kind, bad) for kind in kinds]
    expected, fits = orders.copy(), False
    while not fits:
        for kind, wanted in zip(kinds, seen, strict=True):
            sums = np.bincount(kind, expected)
            expected *= np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)[kind]
        fits = all((np.abs(np.bincount(kind, expected) - wanted) <= TOLERANCE * wanted).all() for kind, wanted in zip(kinds, seen, strict=True))
    return cells[["measure", *KINDS]].assign(rate=expected / orders)


def like_for_like_rates(partner_orders: DataFrame, stg_order_items: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per seller and measure (late, low_review): orders, bad_orders and expected_bad_orders.

    Late deliveries count among delivered seller-orders, low reviews among reviewed
    ones. Unknown sellers, months and states are values of their own. Orders are summed
    up first; only the sums by month, state and category, whose number does not grow
    with the orders, meet in one task for each measure.
    """
    customers = dim_customers.groupBy("customer_id").agg(F.max("customer_state").alias("customer_state"))
    same = (F.col("order_id") == F.col("item_order")) & F.col("seller_id").eqNullSafe(F.col("item_seller"))
    described = partner_orders.join(_main_categories(stg_order_items, dim_products), same, "left").join(customers, "customer_id", "left")
    measures = [("late", "is_delivered = 1", "is_late = 1"), ("low_review", "review_score is not null", "is_low_review = 1")]
    entries = [F.struct(F.lit(name).alias("measure"), F.expr(counts).alias("counts"), F.expr(bad).alias("bad")) for name, counts, bad in measures]
    per_seller = (
        described.select("seller_id", *KINDS, F.inline(F.array(*entries)))
        .where("counts")
        .groupBy("seller_id", "measure", *KINDS)
        .agg(F.count("*").alias("orders"), F.count_if("bad").alias("bad_orders"))
    )
    cells = per_seller.groupBy("measure", *KINDS).agg(F.sum("orders").alias("orders"), F.sum("bad_orders").alias("bad_orders"))
    rates = cells.groupBy("measure").applyInPandas(expected_rates, "measure string, order_month date, customer_state string, category string, rate double")
    own, everywhere = per_seller.alias("own"), rates.alias("everywhere")
    alike = [F.col(f"own.{c}").eqNullSafe(F.col(f"everywhere.{c}")) for c in ("measure", *KINDS)]
    return own.join(everywhere, alike).groupBy("own.seller_id", "own.measure").agg(
        F.sum("orders").alias("orders"), F.sum("bad_orders").alias("bad_orders"), F.sum(F.col("orders") * F.col("rate")).alias("expected_bad_orders")
    )
