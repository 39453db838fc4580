"""Structured Streaming jobs over the marketplace exports.

Each job takes a streaming DataFrame (any file or message source), writes with a
checkpoint so a restart resumes exactly where the last committed batch ended,
and returns the started query. Results are read from the sink:

* raw item ingestion appends through the file sink, whose commit log makes each
  file visible exactly once, even across restarts;
* running aggregates keep their state in the checkpoint and rewrite their
  complete, small result (seller-month or day grain) on every batch, so a
  replayed batch rewrites the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlake.operators import staging
from bazaarlake.sources.landing import order_months


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_order_items_to_raw(
    items: DataFrame, orders: DataFrame, items_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append streamed item rows, each with its `landing_month` (the order's greatest purchase month).

    Rows without such an order are quarantined. One query with one file sink decides
    and writes both, so each input row is in exactly one of `raw_items` and
    `quarantined_items`, also when `orders` has changed at a restart.
    """
    months = order_months(orders).withColumnRenamed("_partition_month", "landing_month")
    place = F.when(F.col("landing_month").isNull(), "quarantine").otherwise("raw")
    keyed = items.join(months, on="order_id", how="left").select(*items.columns, place.alias("destination"), "landing_month")
    return _start(
        keyed.writeStream.format("parquet")
        .partitionBy("destination", "landing_month")
        .option("path", items_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        available_now,
    )


def raw_items(spark: SparkSession, items_dir: str) -> DataFrame:
    """The ingested rows with an order, by `landing_month`."""
    return spark.read.parquet(items_dir).where("destination = 'raw'").drop("destination")


def quarantined_items(spark: SparkSession, items_dir: str) -> DataFrame:
    """The ingested rows without an order that has a purchase month."""
    return spark.read.parquet(items_dir).where("destination = 'quarantine'").drop("destination", "landing_month")


def raw_item_month_counts(raw_items: DataFrame) -> DataFrame:
    """(landing_month, row_count) of the ingested raw item table."""
    return raw_items.groupBy("landing_month").agg(F.count(F.lit(1)).alias("row_count"))


def seller_month_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items joined to their orders as in the item fact, summed per seller and order month.

    Works on a stream or a batch of items; `orders` is static.
    """
    o = staging.stg_orders(orders).select(
        "order_id", F.trunc("order_purchase_date", "month").alias("order_month")
    )
    i = staging.stg_order_items(items).select("order_id", "seller_id", "price", "freight_value")
    return (
        i.join(o, on="order_id", how="inner")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.sum("price").cast("decimal(38,2)").alias("item_revenue"),
            F.sum("freight_value").cast("decimal(38,2)").alias("freight_value"),
        )
    )


def stream_seller_month_revenue(
    items: DataFrame, orders: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running item counts, revenue and freight per seller and order month."""
    agg = seller_month_revenue(items, orders)
    return _start(
        agg.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir),
        available_now,
    )


def stream_dedup_orders(orders: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """One row per order id from a stream that re-sends orders.

    The seen ids live in the checkpointed state store (use the RocksDB provider
    for large key counts); no watermark, because re-sent orders arrive long after
    their purchase time and must still be recognised.
    """
    deduped = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    return _start(
        deduped.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"),
        available_now,
    )


def review_score_daily(reviews: DataFrame) -> DataFrame:
    """Daily review count, mean score and low-score count by creation day."""
    return reviews.groupBy(F.to_date(F.col("review_creation_date").cast("timestamp_ntz")).alias("review_day")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.col("review_score").cast("double")).alias("average_review_score"),
        F.count_if(F.col("review_score").cast("int") <= 2).alias("low_review_count"),
    )


def stream_review_score_daily(
    reviews: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily review figures, counting every row however late it arrives.

    State is one row per calendar day, so it stays small without a watermark.
    """
    return _start(
        review_score_daily(reviews)
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir),
        available_now,
    )
