"""CSV exactness, landing split, raw loads, reloads, refresh and export.

All rows are made up for the tests."""

from __future__ import annotations

import csv
import glob
import os

import pyarrow.parquet as pq
import pytest
from bazaarlake.sources import  loader
from tests.rows import minimal_tables


def landing_case():
    t = minimal_tables()
    t["shop_orders"] = t["shop_orders"] + [
        # o2 exported again with a later month: the greatest month wins
        ("o2", "c1", "delivered", "2018-02-01 09:00:00", None, None, None, "2018-02-20 00:00:00"),
        # no purchase time: unmatched
        ("o9", "c1", "created", None, None, None, None, "2018-03-01 00:00:00"),
    ]
    t["order_items"] = t["order_items"] + [("ghost", "1", "p1", "s1", "2018-01-08 10:00:00", "1.00", "1.00")]
    t["payments"] = t["payments"] + [(None, "1", "boleto", "1", "5.00")]
    return t


def two_month_tables():
    t = minimal_tables()
    t["shop_orders"] = t["shop_orders"] + [
        ("o3", "c1", "delivered", "2018-02-05 10:00:00", None, None, "2018-02-09 10:00:00", "2018-02-15 00:00:00"),
        ("o4", "c1", "delivered", "2018-03-05 10:00:00", None, None, "2018-03-09 10:00:00", "2018-03-15 00:00:00"),
    ]
    t["order_items"] = t["order_items"] + [
        ("o3", "1", "p1", "s1", "2018-02-08 10:00:00", "30.00", "3.00"),
        ("o4", "1", "p1", "s1", "2018-03-08 10:00:00", "40.00", "4.00"),
    ]
    return t


def test_outside_drops_named_by_month_are_loaded(spark, scratch):
    os.makedirs(f"{scratch}/drops/payments")
    with open(f"{scratch}/drops/payments/payments_2018-05.csv", "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        f.write("o7,1,voucher,1,10.00\no7,2,voucher,1,10.00\n")
    with open(f"{scratch}/drops/payments/payments_2018-06.csv", "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
    manifest = loader.load_monthly_partitions(spark, f"{scratch}/drops", f"{scratch}/raw", f"{scratch}/manifest", tables=["payments"])
    assert sorted((r.partition_key, r.row_count) for r in manifest.collect()) == [("2018-05", 2), ("2018-06", 0)]


def test_changed_rows_are_counted_with_repeats(spark):
    before = spark.createDataFrame([("a", None), ("a", None), ("b", "")], "k string, v string")
    after = spark.createDataFrame([("a", None), ("b", None)], "k string, v string")
    compared = loader._compared("made_up", before, after)
    assert tuple(compared.first()) == ("made_up", 3, 2, 3)
    assert compared._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1


def test_digests_alone_are_kept_to_compare_states(spark):
    rows = spark.createDataFrame([("a", "x" * 1000)] * 2 + [("b", None)], "k string, v string")
    kept = loader._kept_digests({"made_up": rows})["made_up"]
    assert kept.columns == ["digest"]
    assert kept.where("length(digest) = 32").count() == 3
    now = loader._row_digests(rows.where("k = 'a'"))
    assert tuple(loader._compared_digests("made_up", kept, now).first()) == ("made_up", 3, 2, 1)
