"""The warehouse as one lazily composed set of models.

`Warehouse` wires staging, star schema and seller analytics together over a
mapping of raw tables. Nothing runs until a model's DataFrame is acted on.
`build_warehouse` writes the eleven mart and analytics tables, reading the
seller-order table back once written so its three readers share one result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.operators import marts, partners, staging
from bazaarlake.plans.workspace import new_work_dir

MART_TABLES = [
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_date",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
]
ANALYTICS_TABLES = [
    "partner_order_performance",
    "partner_monthly_performance",
    "partner_scorecard",
    "partner_kpi_summary",
]
WAREHOUSE_TABLES = MART_TABLES + ANALYTICS_TABLES


class Warehouse:
    """Every model of the warehouse, built on demand from `raw` and cached per instance.

    `raw` maps the source table names (shop_orders, order_items, payments,
    reviews, customers, sellers, products, category_translation) to DataFrames,
    typed or all-text. `tables` may supply already materialized models, which
    then replace their definitions for every reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        tables: Mapping[str, DataFrame] | None = None,
        calendar: tuple[dt.date, dt.date] = (marts.CALENDAR_START, marts.CALENDAR_END),
        min_orders_for_risk: int = 5,
        growth_review_score: float = 4.0,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self._cache: dict[str, DataFrame] = dict(tables or {})
        self._stored: set[str] = set(tables or {})
        self.calendar = calendar
        self.min_orders_for_risk = min_orders_for_risk
        self.growth_review_score = growth_review_score

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """The DataFrame of model `name`."""
        if name not in self._cache:
            build = getattr(type(self), "_build_" + name, None)
            if build is None:
                raise KeyError(f"unknown model: {name}")
            self._cache[name] = build(self)
        return self._cache[name]

    def shared(self, name: str) -> DataFrame:
        """Model `name` for a reader that scans it more than once.

        A stored model is returned as is; otherwise it is written once, as Parquet in
        the session's checkpoint folder, and every later reader scans its own columns
        of that copy, so the branches of one plan do not each recompute its joins.
        """
        if name not in self._stored:
            path = new_work_dir(self.spark, name)
            schema = self.table(name).schema
            _write_table(self.table(name), path)
            self.materialize(name, self.spark.read.schema(schema).parquet(path))
        return self.table(name)

    def materialize(self, name: str, df: DataFrame) -> None:
        """Use `df` (for example a table read back after writing) for model `name`."""
        self._cache[name] = df
        self._stored.add(name)

    # staging
    def _build_stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    def _build_stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    def _build_stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["payments"])

    def _build_stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw["reviews"])

    def _build_stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    def _build_stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    def _build_stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw["category_translation"])

    def _build_stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"], self.table("stg_category_translation"))

    # star schema
    def _build_dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.table("stg_customers"))

    def _build_dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.table("stg_sellers"))

    def _build_dim_products(self) -> DataFrame:
        return marts.dim_products(self.table("stg_products"))

    def _build_dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, *self.calendar)

    def _build_fact_order_items(self) -> DataFrame:
        return marts.fact_order_items(self.table("stg_order_items"), self.table("stg_orders"))

    def _build_fact_payments(self) -> DataFrame:
        return marts.fact_payments(self.table("stg_payments"), self.table("stg_orders"))

    def _build_fact_reviews(self) -> DataFrame:
        return marts.fact_reviews(self.table("stg_reviews"), self.table("stg_orders"))

    # seller analytics
    def _build_reviews_by_order(self) -> DataFrame:
        return partners.reviews_by_order(self.table("fact_reviews"))

    def _build_partner_order_performance(self) -> DataFrame:
        scores = partners.order_review_scores(self.table("stg_reviews"))
        if "fact_order_items" in self._stored:
            # The item fact is already joined and stored: one aggregation of it.
            return partners.partner_order_performance(self.table("fact_order_items"), scores)
        return partners.partner_order_performance_from_staging(
            self.table("stg_order_items"), self.table("stg_orders"), scores
        )

    def _build_partner_monthly_performance(self) -> DataFrame:
        return partners.partner_monthly_performance(
            self.table("partner_order_performance"), self.table("dim_sellers")
        )

    def _build_partner_lifetime_metrics(self) -> DataFrame:
        return partners.partner_lifetime_metrics(self.table("partner_order_performance"), self.table("dim_sellers"))

    def _build_portfolio_benchmarks(self) -> DataFrame:
        return partners.portfolio_benchmarks(self.shared("partner_lifetime_metrics"))

    def _build_partner_scorecard(self) -> DataFrame:
        # Lifetime metrics feed both the benchmarks and the rows they classify.
        return partners.partner_scorecard(
            self.shared("partner_lifetime_metrics"),
            self.table("portfolio_benchmarks"),
            self.min_orders_for_risk,
            self.growth_review_score,
        )

    def _build_partner_kpi_summary(self) -> DataFrame:
        # The summary scans the seller-order rows three times (totals, sellers, customers).
        partner_orders = self.shared("partner_order_performance")
        return partners.partner_kpi_summary(partner_orders, self.table("partner_scorecard"))


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path, compression="zstd")


def build_warehouse(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Write the seven mart and four analytics tables under `out_dir/<table>`.

    Each table replaces its previous version. The seller-order table is written
    first among the analytics and read back, so monthly performance, the
    scorecard and the KPI summary all read the stored rows instead of
    recomputing the joins. Returns (table_name, row_count), counted from the written
    files only when asked for.
    """
    spark = warehouse.spark
    for name in WAREHOUSE_TABLES:
        path = f"{out_dir}/{name}"
        _write_table(warehouse.table(name), path)
        warehouse.materialize(name, spark.read.parquet(path))
    counts = [warehouse.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, counts)


def open_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str, **options) -> Warehouse:
    """A warehouse whose marts and analytics are read from a build under `out_dir`;
    staging is still derived from `raw`."""
    tables = {name: spark.read.parquet(f"{out_dir}/{name}") for name in WAREHOUSE_TABLES}
    return Warehouse(spark, raw, tables=tables, **options)
