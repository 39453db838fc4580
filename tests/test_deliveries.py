"""Deliveries as marketplaces send them, and checks that must fail.

All rows are made up for the tests."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from bazaarlake.functions.text import trim_spaces_or_null
from bazaarlake.operators import insights, quality
from bazaarlake.operators.quantiles import exact_quantiles


def test_only_outer_spaces_are_trimmed(spark):
    texts = spark.createDataFrame([("ok \n",), (" ok ",), ("  ",)], "t string")
    assert [r[0] for r in texts.select(trim_spaces_or_null(F.col("t"))).collect()] == ["ok \n", "ok", None]


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.0] * 90 + [float(i) for i in range(1, 11)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    found = exact_quantiles(table, [("low", "x", 0.25), ("edge", "x", 0.9), ("high", "x", 0.95)]).first()
    assert found["low"] == 0 and found["edge"] == pytest.approx(0.1) and found["high"] == pytest.approx(5.05)


def test_bad_values_trip_their_own_checks(spark):
    segments = spark.createDataFrame([("Monitor",), ("Lost",), ("Lost",), (None,)], "partner_segment string")
    assert [tuple(r) for r in quality.check_accepted_values(segments).collect()] == [("Lost", 2)]
    names = ["partner_month_key", "seller_id", "order_month", "cancellation_rate", "late_delivery_rate", "review_coverage_rate", "low_review_rate"]
    rates = spark.createDataFrame([("a", "s", "2018-01", 0.0, 1.0, None, 0.5), ("b", "s", "2018-02", 0.0, 1.01, 0.0, 0.0)], ", ".join(
        f"{n} {'string' if k < 3 else 'double'}" for k, n in enumerate(names)))
    assert quality.check_rates_in_range(rates).count() == 1
    items = spark.sql("select cast(10.00 as decimal(10,2)) as price")
    for revenue, failures in (("10.01", 0), ("10.02", 1)):
        partners = spark.sql(f"select cast({revenue} as decimal(10,2)) as item_revenue")
        assert quality.check_revenue_reconciles(items, partners).count() == failures


def test_category_revenue_counts_a_sellers_order_once_per_category(spark):
    items = spark.createDataFrame(
        [("o1", "s1", "c1", "p1", 5), ("o1", "s1", "c1", "p1", 5), ("o1", "s1", "c1", "p2", 7), ("o2", None, "c2", "gone", 3)],
        "order_id string, seller_id string, customer_id string, product_id string, price int",
    )
    products = spark.createDataFrame([("p1", "toys"), ("p2", "art")], "product_id string, product_category_name_english string")
    orders = spark.createDataFrame(
        [("o1", "s1", "c1", "2018-01", 4.0), ("o2", None, "c2", None, None)],
        "order_id string, seller_id string, customer_id string, order_month string, review_score double",
    )
    found = {tuple(r) for r in insights.category_revenue_by_month(items, products, orders).collect()}
    assert found == {("2018-01", "toys", 10, 1, 4.0), ("2018-01", "art", 7, 1, 4.0), (None, "unknown", 3, 1, None)}
