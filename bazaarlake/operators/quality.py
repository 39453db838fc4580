"""Data-quality checks over staging, star schema and analytics.

A check returns the rows that violate it; no rows is a pass. The gate runs every
declared check instance, one aggregate per instance (not-null checks of one
model share a single pass), and reports failures per check. Checks are meant to
run on the written tables, so reading a model is a column-pruned scan rather
than a recomputation of its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions.metrics import TOTAL
from bazaarlake.operators.partners import SEGMENTS

# The declared checks: (model, columns) that must not be NULL.
NOT_NULL_CHECKS: list[tuple[str, list[str]]] = [
    ("stg_orders", ["order_id", "customer_id"]),
    ("stg_order_items", ["order_id", "product_id", "seller_id", "price"]),
    ("stg_payments", ["order_id", "payment_value"]),
    ("stg_reviews", ["review_key", "review_id", "order_id"]),
    ("stg_customers", ["customer_id"]),
    ("stg_sellers", ["seller_id"]),
    ("stg_products", ["product_id"]),
    ("dim_date", ["date_day"]),
    ("dim_customers", ["customer_id"]),
    ("dim_sellers", ["seller_id"]),
    ("dim_products", ["product_id"]),
    ("fact_order_items", ["order_item_key", "product_id", "seller_id", "customer_id", "order_date"]),
    ("fact_payments", ["payment_key", "customer_id", "payment_value"]),
    ("fact_reviews", ["review_key", "review_id", "customer_id", "review_score"]),
    ("partner_order_performance", ["partner_order_key", "seller_id", "order_id", "item_revenue"]),
    ("partner_monthly_performance", ["partner_month_key", "seller_id", "order_month", "item_revenue", "order_count"]),
    ("partner_scorecard", ["seller_id", "partner_segment"]),
    ("partner_kpi_summary", ["partner_count", "partner_order_count", "item_revenue"]),
]

# (model, column) whose non-NULL values must be unique.
UNIQUE_CHECKS: list[tuple[str, str]] = [
    ("stg_orders", "order_id"),
    ("stg_reviews", "review_key"),
    ("stg_customers", "customer_id"),
    ("stg_sellers", "seller_id"),
    ("stg_products", "product_id"),
    ("stg_category_translation", "product_category_name"),
    ("dim_date", "date_day"),
    ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_id"),
    ("dim_products", "product_id"),
    ("fact_order_items", "order_item_key"),
    ("fact_payments", "payment_key"),
    ("fact_reviews", "review_key"),
    ("partner_order_performance", "partner_order_key"),
    ("partner_monthly_performance", "partner_month_key"),
    ("partner_scorecard", "seller_id"),
]

# (child model, child column, parent model, parent column).
RELATIONSHIP_CHECKS: list[tuple[str, str, str, str]] = [
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "order_date", "dim_date", "date_day"),
    ("fact_payments", "customer_id", "dim_customers", "customer_id"),
    ("fact_reviews", "customer_id", "dim_customers", "customer_id"),
    ("partner_order_performance", "seller_id", "dim_sellers", "seller_id"),
    ("partner_monthly_performance", "seller_id", "dim_sellers", "seller_id"),
    ("partner_scorecard", "seller_id", "dim_sellers", "seller_id"),
]

ACCEPTED_VALUES_CHECK = ("partner_scorecard", "partner_segment", SEGMENTS)

CUSTOM_CHECKS: list[tuple[str, str]] = [
    ("fact_payments", "non_negative_payments"),
    ("fact_reviews", "review_before_order_budget"),
    ("partner_monthly_performance", "rates_in_range"),
    ("partner_order_performance", "revenue_reconciles"),
]

# Models with a bounded row count (the calendar), safe to broadcast as a parent.
BOUNDED_MODELS = {"dim_date"}

REVIEW_BEFORE_ORDER_BUDGET = 74


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """(model_name, column_name, failures) for each column, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures").select(
        F.lit(model).alias("model_name"), "column_name", F.col("failures").cast("bigint").alias("failures")
    )


def check_not_null(models, checks: list[tuple[str, list[str]]] = NOT_NULL_CHECKS) -> DataFrame:
    """Rows where each declared column is NULL, counted per (model, column)."""
    return _union([null_counts(m, models.table(m), cols) for m, cols in checks])


def repeated_values(model: str, df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of `column` present in more than one row."""
    g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("occurrences") > 1).select(
        F.lit(model).alias("model_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "occurrences",
    )


def check_unique(models, checks: list[tuple[str, str]] = UNIQUE_CHECKS) -> DataFrame:
    """Every repeated non-NULL key value, per declared (model, column)."""
    return _union([repeated_values(m, models.table(m), c) for m, c in checks])


def missing_parents(child_model: str, child: DataFrame, column: str, parent_model: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with their child row counts.

    Child values are counted first, so the anti-join sees each value once.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("failing_rows"))
    keys = parent.select(F.col(parent_column).alias(column))
    if parent_model in BOUNDED_MODELS:
        keys = F.broadcast(keys)
    missing = values.join(keys, on=column, how="left_anti")
    return missing.select(
        F.lit(child_model).alias("model_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "failing_rows",
    )


def check_relationships(models, checks: list[tuple[str, str, str, str]] = RELATIONSHIP_CHECKS) -> DataFrame:
    """Child key values missing from their parent dimension, per declared check."""
    return _union(
        [missing_parents(c, models.table(c), cc, p, models.table(p), pc) for c, cc, p, pc in checks]
    )


def check_accepted_values(df: DataFrame, column: str = "partner_segment", accepted: list[str] = SEGMENTS) -> DataFrame:
    """Each distinct non-NULL value outside `accepted`, with its row count."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def check_non_negative_payments(fact_payments: DataFrame) -> DataFrame:
    """Payment rows with a negative amount; zero and NULL pass."""
    return fact_payments.where(F.col("payment_value") < 0)


def check_review_before_order_budget(fact_reviews: DataFrame, budget: int = REVIEW_BEFORE_ORDER_BUDGET) -> DataFrame:
    """One row with the count of reviews created before their order's date, only
    when that count exceeds `budget` (a same-day review is not counted)."""
    early = F.col("review_creation_at") < F.col("order_date").cast("timestamp_ntz")
    counted = fact_reviews.agg(F.count_if(early).alias("anomaly_count"))
    return counted.where(F.col("anomaly_count") > budget)


def check_rates_in_range(monthly: DataFrame) -> DataFrame:
    """Seller-month rows with any rate outside [0, 1]; NULL rates pass."""
    rates = ["cancellation_rate", "late_delivery_rate", "review_coverage_rate", "low_review_rate"]
    outside = reduce(lambda a, b: a | b, [(F.col(r) < 0) | (F.col(r) > 1) for r in rates])
    return monthly.where(outside).select("partner_month_key", *rates)


def check_revenue_reconciles(fact_order_items: DataFrame, partner_orders: DataFrame) -> DataFrame:
    """One row when item-fact revenue and seller-order revenue differ by more than a cent."""
    source = fact_order_items.agg(F.round(F.sum("price"), 2).cast(TOTAL).alias("source_revenue"))
    partner = partner_orders.agg(F.round(F.sum("item_revenue"), 2).cast(TOTAL).alias("partner_revenue"))
    both = source.crossJoin(partner)  # two one-row aggregates
    return both.where(F.abs(F.col("source_revenue") - F.col("partner_revenue")) > F.lit(0.01))


def profile_review_id_reuse(stg_reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders, with the number of orders."""
    pairs = stg_reviews.where(F.col("order_id").isNotNull()).select("review_id", "order_id").distinct()
    g = pairs.groupBy("review_id").agg(F.count(F.lit(1)).alias("order_count"))
    return g.where(F.col("order_count") >= 2)


def _gate_statement(review_budget: int) -> tuple[str, list[str]]:
    """Spark SQL for the whole gate, with `{model}` placeholders, and the models it reads.

    One statement is analysed once by Catalyst, instead of some three hundred
    DataFrame calls; the checks inside are the same as the functions above.
    Child key values are grouped before the anti-join, and the calendar parent
    (bounded by its date range) is broadcast.
    """
    parts: list[str] = []
    for m, cols in NOT_NULL_CHECKS:
        counts = ", ".join(f"count_if({c} IS NULL) AS `{c}`" for c in cols)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            f"SELECT '{m}' AS model_name, 'not_null' AS check_kind, column_name, CAST(failures AS BIGINT) AS failures "
            f"FROM (SELECT stack({len(cols)}, {stack}) AS (column_name, failures) FROM (SELECT {counts} FROM {{{m}}}))"
        )
    for m, c in UNIQUE_CHECKS:
        parts.append(
            f"SELECT '{m}', 'unique', '{c}', count(*) FROM "
            f"(SELECT {c} FROM {{{m}}} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        )
    for c, cc, p, pc in RELATIONSHIP_CHECKS:
        hint = "/*+ BROADCAST(p) */ " if p in BOUNDED_MODELS else ""
        parts.append(
            f"SELECT {hint}'{c}', 'relationships', '{cc}', CAST(coalesce(sum(x.n), 0) AS BIGINT) FROM "
            f"(SELECT {cc} AS k, count(*) AS n FROM {{{c}}} WHERE {cc} IS NOT NULL GROUP BY {cc}) x "
            f"LEFT ANTI JOIN (SELECT {pc} AS k FROM {{{p}}}) p ON x.k = p.k"
        )
    am, ac, values = ACCEPTED_VALUES_CHECK
    accepted = ", ".join(f"'{v}'" for v in values)
    parts.append(
        f"SELECT '{am}', 'accepted_values', '{ac}', count(DISTINCT {ac}) FROM {{{am}}} "
        f"WHERE {ac} IS NOT NULL AND {ac} NOT IN ({accepted})"
    )
    parts.append(
        "SELECT 'fact_payments', 'custom', 'non_negative_payments', count(*) FROM {fact_payments} WHERE payment_value < 0"
    )
    parts.append(
        "SELECT 'fact_reviews', 'custom', 'review_before_order_budget', "
        f"CASE WHEN count_if(review_creation_at < CAST(order_date AS TIMESTAMP_NTZ)) > {int(review_budget)} THEN 1 ELSE 0 END "
        "FROM {fact_reviews}"
    )
    rates = ["cancellation_rate", "late_delivery_rate", "review_coverage_rate", "low_review_rate"]
    outside = " OR ".join(f"{r} < 0 OR {r} > 1" for r in rates)
    parts.append(
        f"SELECT 'partner_monthly_performance', 'custom', 'rates_in_range', count(*) FROM {{partner_monthly_performance}} WHERE {outside}"
    )
    parts.append(
        "SELECT 'partner_order_performance', 'custom', 'revenue_reconciles', "
        "CASE WHEN abs(s.v - p.v) > 0.01 THEN 1 ELSE 0 END FROM "
        "(SELECT CAST(round(sum(price), 2) AS DECIMAL(38,2)) AS v FROM {fact_order_items}) s CROSS JOIN "
        "(SELECT CAST(round(sum(item_revenue), 2) AS DECIMAL(38,2)) AS v FROM {partner_order_performance}) p"
    )
    body = "\nUNION ALL\n".join(parts)
    text = (
        "SELECT model_name, check_kind, column_name, CAST(failures AS BIGINT) AS failures, "
        "CASE WHEN failures = 0 THEN 'PASS' ELSE 'ERROR' END AS status FROM (\n" + body + "\n)"
    )
    models = sorted(
        {m for m, _ in NOT_NULL_CHECKS}
        | {m for m, _ in UNIQUE_CHECKS}
        | {c for c, _, _, _ in RELATIONSHIP_CHECKS}
        | {p for _, _, p, _ in RELATIONSHIP_CHECKS}
        | {am, "fact_payments", "fact_reviews", "partner_monthly_performance", "fact_order_items", "partner_order_performance"}
    )
    return text, models


def quality_gate(models, review_budget: int = REVIEW_BEFORE_ORDER_BUDGET) -> DataFrame:
    """All 74 checks: (model_name, check_kind, column_name, failures, status).

    failures counts NULL rows (not_null), distinct repeated values (unique),
    child rows without a parent (relationships), distinct unaccepted values
    (accepted_values) and the rows of each custom check. Every check runs; none
    is skipped because another failed. Use `enforce_quality_gate` to stop a run
    on any ERROR.
    """
    text, names = _gate_statement(review_budget)
    frames = {name: models.table(name) for name in names}
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(text, **frames)


class QualityGateError(RuntimeError):
    """Raised when at least one check of the gate reports ERROR."""

    def __init__(self, failures: list[tuple[str, str, str, int]]) -> None:
        lines = ", ".join(f"{m}.{c} {k}: {n}" for m, k, c, n in failures)
        super().__init__(f"{len(failures)} data checks failed: {lines}")
        self.failures = failures


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise QualityGateError when any check failed. Reads at most one row per check."""
    bad = report.where(F.col("status") == "ERROR").select("model_name", "check_kind", "column_name", "failures")
    failures = [tuple(r) for r in bad.collect()]
    if failures:
        raise QualityGateError(failures)
