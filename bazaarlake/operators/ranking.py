"""Global row numbers without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. Here rows
are range-partitioned on the sort keys, numbered inside each partition after a
local sort, and shifted by the row counts of all earlier partitions. Only one
count per partition (bounded by the partition count, not the data) is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row in `order` (a total order is the
    caller's job: add a unique tie-break column).

    The ranged rows are checkpointed to the session's checkpoint folder, so the
    partition ids read by the counting pass and by the numbering pass are the same
    rows, and the lineage is cut.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("global_row_number needs the session's checkpoint folder (spark.checkpoint.dir)")
    ranged = ranged.checkpoint(eager=True)
    # monotonically_increasing_id is partition_id * 2^33 + position in the partition.
    local = F.col("_local") - F.col("_part").cast("bigint") * F.lit(1 << 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below sorts at most `n_parts` rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = ranged.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def global_running_total(df: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Add `name`, the sum of `weight` over this row and all rows before it in `order`.

    As for row numbers: a sum within each range partition, shifted by the sums of
    the partitions before it.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = ranged.groupBy("_part").agg(F.sum(weight).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.sum(weight).over(Window.partitionBy("_part").orderBy(*order))
    return ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_within")).drop(
        "_part", "_within", "_offset"
    )
