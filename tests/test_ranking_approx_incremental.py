"""Distributed ranking against a brute-force sort, approximate answers within
their tolerance, and incremental seller-order rows against a full rebuild."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from bazaarlake.operators import approx
from bazaarlake.operators.ranking import global_row_number
from bazaarlake.plans import jobs


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(f"k{i}", rnd.choice([None, 1.0, 2.5, 2.5, 3.0, rnd.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(5)
    ranked = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rn", partitions=7)
    got = sorted((r.rn, r.id) for r in ranked.collect())
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert [i for _, i in got] == [r[0] for r in expected]
    assert [n for n, _ in got] == list(range(1, len(rows) + 1))


def _bounds(values, q):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    lo = xs[math.floor(max(0.0, q - 0.01) * (n - 1))]
    hi = xs[math.ceil(min(1.0, q + 0.01) * (n - 1))]
    return lo, hi


def test_approx_benchmarks_within_rank_tolerance(spark, data_dir):
    lifetime = jobs.partner_lifetime_metrics(spark, str(data_dir / "sf0.01"))
    got = approx.approx_portfolio_benchmarks(lifetime).first()
    rows = lifetime.collect()
    for col, src, q in [
        ("revenue_p80", "item_revenue", 0.8),
        ("orders_p50", "order_count", 0.5),
        ("cancellation_rate_p75", "cancellation_rate", 0.75),
        ("late_delivery_rate_p75", "late_delivery_rate", 0.75),
        ("review_score_p25", "average_review_score", 0.25),
    ]:
        lo, hi = _bounds([r[src] for r in rows], q)
        assert float(lo) <= float(got[col]) <= float(hi), col


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    est = jobs.approx_seller_month_customers(spark, folder)
    exact = jobs.partner_monthly_performance(spark, folder).select(
        F.col("seller_id").alias("s"), F.col("order_month").alias("m"), "customer_count", F.col("order_count").alias("n")
    )
    cond = (est.seller_id == exact.s) & est.order_month.eqNullSafe(exact.m)
    j = est.join(exact, cond).collect()
    assert len(j) == exact.count()
    for r in j:
        assert abs(r.customer_count_approx - r.customer_count) <= 0.05 * r.customer_count
        assert r.order_count == r.n


def _interpolated(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_exact_quantiles_match_brute_force(spark):
    from decimal import Decimal

    from bazaarlake.operators.quantiles import exact_quantiles

    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        money = None if i % 17 == 0 else Decimal(rnd.randint(0, 5000)) / 100
        rate = None if i % 5 == 0 else rnd.choice([0.0, 0.25, 1 / 3, rnd.random()])
        rows.append((money, rate, None))
    df = spark.createDataFrame(rows, "m decimal(38,2), r double, e double").repartition(4)
    specs = [("m80", "m", 0.8), ("r75", "r", 0.75), ("r25", "r", 0.25), ("e50", "e", 0.5)]
    got = exact_quantiles(df, specs).first()
    exp_m = _interpolated([r[0] for r in rows], Decimal("0.8"))
    assert got.m80 == exp_m
    assert abs(got.r75 - _interpolated([r[1] for r in rows], 0.75)) < 1e-15
    assert abs(got.r25 - _interpolated([r[1] for r in rows], 0.25)) < 1e-15
    assert got.e50 is None


def test_exact_quantiles_of_long_columns_match_brute_force(spark):
    from decimal import Decimal

    from bazaarlake.operators.quantiles import FEW_VALUES, exact_quantiles

    rnd = random.Random(5)
    # Nearly equal large amounts, rates most of which are 0, and one value throughout.
    rows = [(Decimal(10**17 + rnd.randint(0, 900)) / 100, rnd.choice([0.0, 0.0, 0.0, rnd.random()]), 7.5) for _ in range(4 * FEW_VALUES)]
    df = spark.createDataFrame(rows, "m decimal(38,2), r double, s double").repartition(4)
    levels = [0.0, 0.5, 0.8, 0.9, 1.0]
    got = exact_quantiles(df, [(f"{c}{i}", c, q) for c in "mrs" for i, q in enumerate(levels)]).first()
    for i, q in enumerate(levels):
        assert got[f"m{i}"] == _interpolated([r[0] for r in rows], Decimal(repr(q)))
        assert abs(got[f"r{i}"] - _interpolated([r[1] for r in rows], q)) < 1e-12
        assert got[f"s{i}"] == 7.5


def test_distinct_sketches_grow_with_their_group(spark):
    orders = spark.createDataFrame([("s1", "2018-01", "c1"), ("s1", "2018-01", ""), ("s1", "2018-01", None)], "seller_id string, order_month string, customer_id string")
    estimate = approx.approx_seller_month_customers(orders, orders)
    assert [tuple(r) for r in estimate.collect()] == [("s1", "2018-01", 2, 3)]
    # MS[0], MS[1] and so on are registers held for every group, however small.
    assert "MS[0]" not in estimate._jdf.queryExecution().executedPlan().toString()
