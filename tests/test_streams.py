"""Streams stopped and restarted from their checkpoints give the batch answer."""

from __future__ import annotations

import pytest
from bazaarlake.operators.staging import stg_order_items, stg_orders
from bazaarlake.streaming import marketplace_streams as streams
from pyspark.sql import functions as F


def split_into_files(df, folder, parts):
    """Write `df` as `parts` numbered batches of files, returned as their folders."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    dirs = []
    for p in range(parts):
        path = f"{folder}/batch{p}"
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        dirs.append(path)
    return dirs


def stream_of(spark, schema, src):
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(src)


def run_in_two_sessions(spark, df, scratch, start):
    """Run a stream over the first batches, stop, add the rest, restart from the checkpoint."""
    src = f"{scratch}/src"
    staged = split_into_files(df, f"{scratch}/staged", 3)
    for i, path in enumerate(staged[:2]):
        spark.read.parquet(path).write.parquet(f"{src}/b{i}")
    for q in start(stream_of(spark, df.schema, src)):
        q.awaitTermination()
    spark.read.parquet(staged[2]).write.parquet(f"{src}/b2")
    for q in start(stream_of(spark, df.schema, src)):
        q.awaitTermination()


def test_item_ingestion_exactly_once(spark, data_dir, scratch):
    folder = data_dir / "odd"
    items = spark.read.parquet(f"{folder}/order_items.parquet")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    run_in_two_sessions(
        spark, items, scratch,
        lambda s: [streams.stream_order_items_to_raw(s, orders, f"{scratch}/items", f"{scratch}/ck")],
    )
    raw = streams.raw_items(spark, f"{scratch}/items")
    quarantine = streams.quarantined_items(spark, f"{scratch}/items")
    assert raw.count() + quarantine.count() == items.count()
    assert raw.drop("landing_month").exceptAll(items.join(quarantine.select("order_id").distinct(), "order_id", "left_anti").select(*items.columns)).count() == 0
    months = {r.order_id: r.landing_month for r in orders.groupBy("order_id").agg(
        F.max(F.date_format("order_purchase_timestamp", "yyyy-MM")).alias("landing_month")).collect()}
    for r in raw.select("order_id", "landing_month").distinct().collect():
        assert months[r.order_id] == r.landing_month


def test_items_stay_whole_when_orders_arrive_between_runs(spark, data_dir, scratch):
    folder = data_dir / "odd"
    items = spark.read.parquet(f"{folder}/order_items.parquet")
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    known = iter([orders.where(F.xxhash64("order_id") % 2 == 0), orders])
    run_in_two_sessions(
        spark, items, scratch,
        lambda s: [streams.stream_order_items_to_raw(s, next(known), f"{scratch}/items", f"{scratch}/ck")],
    )
    landed = streams.raw_items(spark, f"{scratch}/items").drop("landing_month").unionByName(streams.quarantined_items(spark, f"{scratch}/items"))
    assert landed.exceptAll(items).count() == 0 and items.exceptAll(landed).count() == 0


def test_dedup_orders_one_row_per_id_across_restart(spark, data_dir, scratch):
    orders = spark.read.parquet(f"{data_dir / 'odd'}/shop_orders.parquet")
    run_in_two_sessions(spark, orders, scratch, lambda s: [streams.stream_dedup_orders(s, f"{scratch}/out", f"{scratch}/ck")])
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("order_id").distinct().count()
    assert got.count() == orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert got.exceptAll(orders).count() == 0


def test_daily_reviews_count_late_rows(spark, data_dir, scratch):
    reviews = spark.read.parquet(f"{data_dir / 'odd'}/reviews.parquet")
    run_in_two_sessions(spark, reviews, scratch, lambda s: [streams.stream_review_score_daily(s, f"{scratch}/out", f"{scratch}/ck")])
    got = {r.review_day: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/out").collect()}
    exp = {r.review_day: tuple(r)[1:] for r in streams.review_score_daily(reviews).collect()}
    assert got.keys() == exp.keys()
    for day, (n, mean, low) in exp.items():
        assert got[day][0] == n and got[day][2] == low and abs(got[day][1] - mean) < 1e-12
