"""Staging: one cleaning function per raw table.

Each function takes the raw table (typed Parquet or the all-text CSV load) and
returns the cleaned rows: keys that must exist are required, names and types
are fixed, nothing is deduplicated. Audit columns (`_loaded_at`,
`_partition_month`) are dropped by selecting only the source columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.metrics import MONEY, composite_key
from bazaarlake.functions.text import trim_spaces_or_null

TS = "timestamp_ntz"


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with an id; timestamps renamed and typed; purchase date derived."""
    purchase = F.col("order_purchase_timestamp").cast(TS)
    return orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("order_status").cast("string").alias("order_status"),
        purchase.alias("order_purchase_at"),
        F.col("order_approved_at").cast(TS).alias("order_approved_at"),
        F.col("order_delivered_carrier_date").cast(TS).alias("order_delivered_carrier_at"),
        F.col("order_delivered_customer_date").cast(TS).alias("order_delivered_customer_at"),
        F.col("order_estimated_delivery_date").cast(TS).alias("order_estimated_delivery_at"),
        purchase.cast("date").alias("order_purchase_date"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items with an order and a product; a missing seller is kept."""
    return items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("order_item_id").cast("int").alias("order_item_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("shipping_limit_date").cast(TS).alias("shipping_limit_at"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments with an order; a missing type becomes 'unknown'; negative values stay."""
    return payments.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        F.coalesce(F.col("payment_type").cast("string"), F.lit("unknown")).alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast(MONEY).alias("payment_value"),
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with both ids, keyed by review and order; blank comments become NULL."""
    return reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()).select(
        composite_key(F.col("review_id"), F.col("order_id")).alias("review_key"),
        F.col("review_id").cast("string").alias("review_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("review_score").cast("int").alias("review_score"),
        trim_spaces_or_null(F.col("review_comment_title").cast("string")).alias("review_comment_title"),
        trim_spaces_or_null(F.col("review_comment_message").cast("string")).alias("review_comment_message"),
        F.col("review_creation_date").cast(TS).alias("review_creation_at"),
        F.col("review_answer_timestamp").cast(TS).alias("review_answered_at"),
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with an id; zip kept as text; state upper-cased."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_unique_id").cast("string").alias("customer_unique_id"),
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.col("customer_city").cast("string").alias("customer_city"),
        F.upper(F.col("customer_state").cast("string")).alias("customer_state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with an id; zip kept as text; state upper-cased."""
    return sellers.where(F.col("seller_id").isNotNull()).select(
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        F.col("seller_city").cast("string").alias("seller_city"),
        F.upper(F.col("seller_state").cast("string")).alias("seller_state"),
    )


def stg_category_translation(translation: DataFrame) -> DataFrame:
    """Translations with a source name; repeated names are kept."""
    return translation.where(F.col("product_category_name").isNotNull()).select(
        F.col("product_category_name").cast("string").alias("product_category_name"),
        F.col("product_category_name_english").cast("string").alias("product_category_name_english"),
    )


def whole_number(text: Column, name: str) -> Column:
    """Numeric text rounded to the nearest integer, halves away from zero ('500.0' -> 500).

    Text that is not a number stops the job, whatever the session's ANSI setting.
    """
    number = text.cast("string").try_cast("decimal(38,6)")
    checked = F.when(
        text.isNotNull() & number.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a number: "), text.cast("string"))),
    ).otherwise(number)
    return F.round(checked, 0).cast("int")


SIZE_COLUMNS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an id, their English category and four integer sizes.

    `translation` is the cleaned translation table. The join matches the category
    exactly as given; a missing category or translation becomes 'unknown'. The
    translation table is a small vocabulary, so Spark broadcasts it by its measured
    size; nothing here forces a broadcast.
    """
    p = products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_category_name").cast("string").alias("_category"),
        *[F.col(c) for c in SIZE_COLUMNS],
    )
    t = translation.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = p.join(t, on="_category", how="left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_category"), F.lit("unknown")).alias("product_category_name"),
        F.coalesce(F.col("_english"), F.lit("unknown")).alias("product_category_name_english"),
        *[whole_number(F.col(c), c).alias(c) for c in SIZE_COLUMNS],
    )
