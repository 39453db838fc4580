"""Late risk at purchase: what it may know, and how well it ranks and adds up."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaarlake.operators import late_risk
from bazaarlake.plans import jobs

NAMES = ("stg_orders", "stg_order_items", "dim_customers", "dim_sellers")


def risks(wh) -> dict:
    return {r.order_id: (r.order_month, r.late_risk) for r in late_risk.late_delivery_risk(*map(wh.table, NAMES)).collect()}


def order(oid, bought, delivered, promised, status="delivered", customer="c1"):
    return (oid, customer, status, bought and f"{bought} 10:00:00", None, None, delivered and f"{delivered} 10:00:00", f"{promised} 00:00:00")


def item(oid, seller="s1"):
    return (oid, "1", "p1", seller, "2018-01-08 10:00:00", "10.00", "1.00")


def test_later_events_leave_earlier_estimates_alone(spark, data_dir):
    wh = jobs.warehouse(spark, str(data_dir / "sf0.001"))
    before = risks(wh)
    stg = wh.table("stg_orders")
    known = "order_delivered_customer_at < '2018-03-01'"
    forgotten = {c: f"case when {known} then {c} end as {c}" for c in ("order_delivered_customer_at", "order_delivered_carrier_at")}
    wh.materialize("stg_orders", stg.selectExpr(*[forgotten.get(c, c) for c in stg.columns]))
    after = risks(wh)
    early = {o for o, (month, _) in before.items() if month and month <= dt.date(2018, 3, 1)}
    assert early and {o: before[o][1] for o in early} == pytest.approx({o: after[o][1] for o in early})
    assert before != after


def test_ranking_and_mean(spark, data_dir):
    wh = jobs.warehouse(spark, str(data_dir / "sf0.1"))
    once = wh.table("stg_orders").groupBy("order_id").agg({"*": "count"}).where("`count(1)` = 1").select("order_id")
    delivered = wh.table("stg_orders").where("order_status = 'delivered' and order_delivered_customer_at is not null").join(once, "order_id")
    outcome = delivered.selectExpr("order_id", "order_delivered_customer_at > order_estimated_delivery_at as late")
    rows = late_risk.late_delivery_risk(*map(wh.table, NAMES)).where("late_risk is not null").join(outcome, "order_id").toPandas()
    assert rows.late_risk.between(0, 1).all()
    assert abs(rows.late_risk.mean() - rows.late.mean()) < 0.01
    ranks, n_late = rows.late_risk.rank(), rows.late.sum()
    pairs_won = ranks[rows.late].sum() - n_late * (n_late + 1) / 2
    assert pairs_won / (n_late * (len(rows) - n_late)) > 0.65
